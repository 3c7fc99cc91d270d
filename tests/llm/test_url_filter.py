"""Tests for URL rules and block propagation through redirects and canonical links.

All URLs are synthetic.
"""

import itertools

import pytest

from feedmill.llm import plans, plans_sql
from feedmill.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.llm.corpus import SCHEMAS, with_conflicting_columns, write_corpus
from tests.support import assert_matches_sql, create_df, get_executed_plan, rows_of

RULES = [
    ("block", "bad.test", "/"),
    ("allow", "bad.test", "/fine"),
    ("block", "site.test", "/a/bad"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/A?b#c",
    "http://example.com/EN/",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://É.net/es/é\nx",
    "http://net/fr/",
    "http://.net/fr/",
    "a/b?u=http://x.net/es/1://y.com/",
    "http://" + "a." * 3000 + "net/es/" + "b" * 50_000,
]


def make_canonical_html(target_url):
    return f'<html><head><link rel="canonical" href="{target_url}"></head></html>'


def get_verdicts(spark, pages, rules=RULES, redirects=None):
    pages_df = create_df(
        spark,
        [(page_id, *page) for page_id, page in enumerate(pages)],
        SCHEMAS["pages"],
    )
    redirects_df = redirects and create_df(
        spark, redirects, "source string, target string"
    )
    verdicts_df = filter_urls(
        with_conflicting_columns(pages_df),
        create_df(spark, rules, RULE_SCHEMA),
        redirects_df,
    )
    assert "Python" not in get_executed_plan(verdicts_df)
    return [
        row[1:] for row in rows_of(verdicts_df, "page_id", "verdict", "blocked_alias")
    ]


def test_rule_verdicts_match_reference_sql(spark, sample_dir, tmp_path, either_size):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (6, EDGE_CASE_URLS[6]),
        (None, "http://x.net/es/", "<" * 100_000),
    ]
    for data_dir in sample_dir, write_corpus(tmp_path, pages=pages):
        verdicts_df = plans.url_verdicts(spark, data_dir).drop("blocked_alias")
        assert_matches_sql(verdicts_df, data_dir, plans_sql.URL_RULE_VERDICTS)


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, either_size):
    pages = [
        ("http://bad.test/x", make_canonical_html("http://mirror.test/x")),
        ("https://MIRROR.test/x/?utm_source=feed#top", None),
        (
            "http://short.test/1",
            "<META HTTP-EQUIV=Refresh CONTENT='0; URL=http://bad.test/fine'>",
        ),
        ("http://bad.test/fine", make_canonical_html("//mirror.test/x")),
        ("http://mirror.test/x?page=2", '<a href="http://bad.test/x">'),
        ("http://other.test/", make_canonical_html("http://bad.test/never-crawled")),
        (None, make_canonical_html("http://bad.test/x")),
    ]
    assert get_verdicts(spark, pages) == [
        ("block", None),
        ("block", "bad.test/x"),
        ("block", "bad.test/x"),
        ("allow", None),
        ("allow", None),
        ("block", "bad.test/never-crawled"),
        ("allow", None),
    ]


def test_resolves_relative_links_and_ignores_non_alias_links(spark):
    blocked_html = [
        make_canonical_html("/a/bad"),
        make_canonical_html("../bad"),
        make_canonical_html("./../../../a/bad?x=1&amp;y=2"),
        "<link href=http://bad.test/ rel=canonical>",
    ]
    allowed_html = [
        make_canonical_html("bad"),
        make_canonical_html("#top"),
        make_canonical_html("mailto:x@bad.test"),
        '<link rel="stylesheet" href="http://bad.test/s.css">',
        f"<!-- {make_canonical_html('http://bad.test/')} -->",
        f"<script>'{make_canonical_html('http://bad.test/')}'</script>",
    ]
    pages = [
        (f"http://site.test/a/b/{i}", html)
        for i, html in enumerate(blocked_html + allowed_html)
    ]
    verdicts = [verdict for verdict, _ in get_verdicts(spark, pages)]
    assert verdicts == ["block"] * len(blocked_html) + ["allow"] * len(allowed_html)


def test_follows_long_redirect_chains_cycles_and_hubs(spark):
    chain = [f"http://hop.test/{i * 37 % 101}" for i in range(40)]
    spokes = [f"http://spoke.test/{i}" for i in range(60)]
    cycle = ["http://loop.test/a", "http://loop.test/b"]
    redirects = list(itertools.pairwise(["http://bad.test/", *chain]))
    redirects += [(spoke, chain[-1]) for spoke in spokes]
    redirects += [
        tuple(cycle),
        tuple(cycle[::-1]),
        (None, cycle[0]),
        ("http://bad.test/", None),
    ]
    verdicts = get_verdicts(
        spark, [(url, "") for url in chain + spokes + cycle], redirects=redirects
    )
    assert verdicts == [("block", "bad.test")] * 100 + [("allow", None)] * 2


@pytest.mark.parametrize(
    "rules, verdict",
    [
        ([], "allow"),
        ([("block", "A.test", "")], "block"),
        (
            [
                ("block", "a.test", "/"),
                ("allow", "a.test", "/"),
                ("block", "a.test", "/"),
            ],
            "allow",
        ),
        ([("block", "test", "/xy"), ("allow", "a.test", "/")], "allow"),
        (
            [("block", None, "/"), ("block", "a.test", None), (None, "a.test", "/")],
            "allow",
        ),
    ],
)
def test_ties_resolve_to_allow_and_incomplete_rules_are_ignored(spark, rules, verdict):
    assert get_verdicts(spark, [("http://a.test/xyz", "")], rules) == [(verdict, None)]
