"""Small synthetic corpora and reference implementations of the operators."""

import random
import re
import string
import zlib
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from feedmill.llm.encoding import tokenizer_path
from tests.support import create_arrow_table, create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
# Column names that the operators also use, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "score label draw size tokens group shard slot ids start length offset sequence_id node region "
    "row_key n_words hit_words item_ids n_pseudonyms kept host path rule verdict document count "
    "_key _salt _row _block _digest a.b"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "an be ción da er fü go hi ing jo ka le mo nu or pé que re st th un ver".split()
)


def prose(seed, words):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    text = []
    is_sentence_start = True
    for _ in range(words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1])[0]
        text.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(text).strip()


def junk(seed, words):
    """Generate low-quality text with one of four defects, selected by the seed."""
    rng = random.Random(seed)
    clean_words = prose(seed, words).split()
    return [
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " ".join(word + 3 * rng.choice("#$%&*") for word in clean_words),
        " | ".join(clean_words),
        " ".join(word for word in clean_words[:4] for _ in range(words // 4)),
    ][seed % 4]


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two words",
    "TWO  WORDS\n",
    "  spaces   around and\u00a0inside\u2003\x1c\x85 ▁marks▁▁ ",
    "É é e\u0301 \u0301 ΟΔΟΣ İ ß ﬁ 日本語のテキスト 😀\U0001f9ff \x00 \ufffd",
    "it's <s> </s> <unk> <|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> 'll 12345",
    "line\nline\n\n \nline\r\nline\r\n#*$%&|<>",
    "again and " * 40,
    "x" * 5000,
    "abcdefgh abcdefghi abcdefghabcdefgh abcdefghabcdefghi abcdefghabcdefghabcdefgh1 "
    * 3,
    prose(1, 30_000),
]
# Edge-case texts, then duplicate rows, one ID with two texts, duplicate texts, and null and extreme IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(100, prose(2, 60))] * 3,
    (101, prose(3, 60)),
    (101, prose(4, 60)),
    (102, prose(2, 60)),
    (None, prose(5, 60)),
    (None, None),
    (-(2**63), prose(6, 25)),
    (2**63 - 1, prose(7, 25)),
]


def with_conflicting_columns(df):
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame of (doc_id, text) rows with extra conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def write_corpus(output_dir, **tables):
    """Write all four corpus tables and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema)[0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_table_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


@cache
def _tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def library_ids(text, end_id, name="word_bpe_49k.json"):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def token_ids_to_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def checksum(token_ids):
    return zlib.crc32(token_ids_to_bytes(token_ids))


def extract_lowercase_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def shingle_set(text, shingle_size):
    words = extract_lowercase_words(text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(sets, threshold_percent):
    """Compare all sets pairwise and return the index pairs that meet the Jaccard threshold."""
    return {
        (a, b)
        for b, second in enumerate(sets)
        for a, first in enumerate(sets[:b])
        if first
        and 100 * min(len(first), len(second))
        >= threshold_percent * max(len(first), len(second))
        and 100 * len(first & second) >= threshold_percent * len(first | second)
    }


def component_ids(rows, shingle_size, threshold_percent):
    """Return the minimum document ID in each row's connected component."""
    components = [{index} for index in range(len(rows))]
    for a, b in brute_force_similar_pairs(
        [shingle_set(text, shingle_size) for _, text in rows], threshold_percent
    ):
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]
    return [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
