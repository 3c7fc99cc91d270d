"""Filter pages with URL allow and block rules, propagating blocks to each page's aliases.

Redirects and canonical links mark two URLs as aliases of the same page. Each connected component
of those links is one page, and one blocked URL blocks all of its aliases that no rule explicitly
allows. The implementation uses only DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
)

from feedmill.operators.graphs import component_labels
from feedmill.operators.joins import JoinSide, join_unique
from feedmill.workspace import materialize_table

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_URL_KEY_COLUMNS = ["host", "path"]
_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"(?:^|(?<=&))(?:utm_[a-z]+|fbclid|gclid)=[^&]*(?:&|\z)"
# Comments and scripts are matched too, so that tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_ATTRIBUTE_VALUE_PREFIX = r"""\s*=\s*["']?\s*"""
_CANONICAL_TARGET = rf"""(?is)^link(?=.*\srel{_ATTRIBUTE_VALUE_PREFIX}canonical\b).*?\shref{_ATTRIBUTE_VALUE_PREFIX}([^\s"']+)"""
_REFRESH_TARGET = rf"""(?is)^meta(?=.*\shttp-equiv{_ATTRIBUTE_VALUE_PREFIX}refresh\b).*?\burl{_ATTRIBUTE_VALUE_PREFIX}([^\s"']+)"""


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` per page.

    ``pages`` has ``page_id``, ``url`` and ``html``, which is parsed for canonical links and meta
    refresh redirects. ``redirects`` optionally adds crawler redirects as ``source`` and ``target``
    URLs. URLs that differ only in scheme, fragment, tracking parameters or a trailing slash are
    treated as the same URL.

    A rule (``RULE_SCHEMA``) matches its host and all subdomains by path prefix. The longest rule
    wins, and allow rules win ties. A page with no matching rule is allowed unless one of its
    aliases is blocked, in which case ``blocked_alias`` is the lexicographically smallest of those.
    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Every
    row of ``pages`` produces one output row, and rules with a null field are ignored.
    """
    url = col("url")
    parsed_pages = materialize_table(
        pages.select(
            "page_id",
            *_url_columns(url),
            _link_targets(url, col("html")).alias("targets"),
        )
    )
    links = parsed_pages.select(
        col("node").alias("source"), explode("targets").alias("target")
    )
    urls = parsed_pages.select(*_URL_KEY_COLUMNS, "node")
    if redirects is not None:
        links = links.union(redirects.select(_normalize_url(col("source")), "target"))
        urls = urls.union(redirects.select(*_url_columns(col("source"))))
    urls = urls.union(links.select(*_url_columns(col("target"))))

    rule_matches = JoinSide(_match_longest_rules(urls, rules))
    blocked = rule_matches.join_to(urls, _URL_KEY_COLUMNS, "inner").filter(
        col("verdict") == BLOCK
    )
    edges = (
        links.select("source", _normalize_url(col("target"))).toDF("a", "b").dropna()
    )
    aliases = _propagate_blocks(blocked.select("node").dropna().distinct(), edges)

    joined = join_unique(
        rule_matches.join_to(parsed_pages.drop("targets"), _URL_KEY_COLUMNS),
        aliases,
        ["node"],
    )
    alias = when(col("rule").isNull(), col("blocked_alias"))
    verdict = coalesce("verdict", when(alias.isNull(), ALLOW).otherwise(BLOCK))
    return joined.select(
        "page_id",
        *_URL_KEY_COLUMNS,
        "rule",
        verdict.alias("verdict"),
        alias.alias("blocked_alias"),
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group_index)


def _host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def _normalize_url(url: Column) -> Column:
    """Return the normalised form shared by equivalent URLs, or null if there is no host."""
    query = rtrim(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMETER, ""), lit("&")
    )
    host_path = concat(_host(url), rtrim(_extract_url_part(url, 2), lit("/")))
    return when(
        _extract_url_part(url, 1) != "",
        concat_ws("?", host_path, nullif(query, lit(""))),
    )


def _url_columns(url: Column) -> list[Column]:
    return [
        _host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        _normalize_url(url).alias("node"),
    ]


def _link_targets(url: Column, html: Column) -> Column:
    """Return the absolute URLs of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        patterns = _CANONICAL_TARGET, _REFRESH_TARGET
        raw_target = concat(*(regexp_extract(tag, pattern, 1) for pattern in patterns))
        return replace(raw_target, lit("&amp;"), lit("&"))

    targets = array_remove(
        transform(regexp_extract_all(html, lit(_HEAD_TAG)), extract_target), ""
    )
    return array_distinct(transform(targets, lambda link: _resolve_url(url, link)))


def _resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve a possibly relative link against ``base_url``."""

    def apply_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(1)))
        appended = when(segment == ".", segments).otherwise(
            array_append(segments, segment)
        )
        return when(segment == "..", parent).otherwise(appended)

    origin = concat(lit("://"), _extract_url_part(base_url, 1))
    path = _extract_url_part(base_url, 2)
    link_segments = split(concat(lit("../"), link), "/")
    resolved_path = array_join(
        aggregate(link_segments, split(path, "/"), apply_segment), "/"
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(lit(":"), link))
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, path, link))
        .when(link.startswith("#"), base_url)
        .otherwise(concat(origin, resolved_path))
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest ``rule`` and its ``verdict`` for each ``host`` and ``path`` with a match.

    Each URL is exploded into join keys: its domain suffixes, and its path prefixes of the lengths
    used by rules. This keeps the lookup an equi-join, however many rules one host has.
    """
    domain = _host(concat(lit("://"), "host")).alias("domain")
    normalized = rules.select(domain, col("path").alias("prefix"), "verdict")
    valid_rules = normalized.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("domain") != "")
    )
    unique_rules = (
        valid_rules.dropna()
        .groupBy("domain", "prefix")
        .agg(F.min("verdict").alias("verdict"))
    )
    max_depth, prefix_lengths = unique_rules.agg(
        F.max(size(split("domain", r"\."))), collect_set(F.length("prefix"))
    ).first()

    domains = [
        substring_index("host", ".", -depth) for depth in range(1, (max_depth or 1) + 1)
    ]
    prefixes = [substring("path", 1, length) for length in prefix_lengths or [0]]
    join_keys = (
        urls.select(*_URL_KEY_COLUMNS)
        .withColumn("domain", explode(array_distinct(array(*domains))))
        .withColumn("prefix", explode(array_distinct(array(*prefixes))))
    )
    rule = concat("domain", "prefix")
    priority = struct(
        F.length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    matches = join_unique(join_keys, unique_rules, ["domain", "prefix"], "inner")
    best_matches = matches.groupBy(*_URL_KEY_COLUMNS).agg(
        F.max(priority).alias("winner")
    )
    return best_matches.select(*_URL_KEY_COLUMNS, "winner.rule", "winner.verdict")


def _propagate_blocks(blocked: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each blocked ``node``, and each connected to one, to its component's minimum blocked node."""
    blocked = materialize_table(blocked)
    components = component_labels(edges)
    blocked_components = (
        components.join(blocked, "node").groupBy("label").agg(F.min("node"))
    )
    propagated = join_unique(
        components, blocked_components.toDF("label", "alias"), ["label"], "inner"
    )
    all_blocked = propagated.select("node", "alias").union(
        blocked.select("node", "node")
    )
    return all_blocked.groupBy("node").agg(F.min("alias").alias("blocked_alias"))
