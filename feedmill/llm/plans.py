"""Corpus operators configured with production settings and bound to a data directory.

The directory contains the ``documents``, ``labels``, ``benchmark`` and ``pages`` tables. A plan
takes ``(spark, data_dir)`` and returns a report on the whole corpus. A stage takes ``(spark,
documents, data_dir)`` and returns the filtered or transformed documents.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, crc32, lit, sha2, size, struct

from feedmill.llm.decontamination import find_benchmark_passages, is_contaminated
from feedmill.llm.encoding import tokenizer_path
from feedmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from feedmill.llm.packing import tokenize_and_split, pack_pieces
from feedmill.llm.pseudonyms import pseudonymize
from feedmill.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from feedmill.llm.quality_rules import apply_quality_rules, learn_quality_rules
from feedmill.llm.sharding import assign_shards
from feedmill.llm.shingles import Similarity
from feedmill.llm.token_counts import count_tokens
from feedmill.llm.token_files import read_token_files, write_token_files
from feedmill.llm.training import is_held_out
from feedmill.llm.url_filter import ALLOW, BLOCK, filter_urls
from feedmill.sources.warehouse import table_path
from feedmill.workspace import new_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
STORED_END_ID, PACKED_END_ID = 1, 2
MIN_QUALITY_SCORE = 0.3
SHARDS = 16
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.feedmill.pseudonyms.secret"
_INSECURE_DEFAULT_KEY = "public key for rehearsals"


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how much of it fits in the context window."""
    documents = _read(spark, data_dir, "documents")
    return count_tokens(documents, tokenizer_path(COUNTING_TOKENIZER), CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = _read(spark, data_dir, "documents")
    model = _train_quality_model(spark, data_dir)
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return score_quality(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, co-locating identical texts."""
    return assign_shards(_read(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "tokens",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, read them back and return per-document metadata."""
    documents = _read(spark, data_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        documents, output_dir, tokenizer_path(TRAINING_TOKENIZER), STORED_END_ID
    )
    return _with_checksum(read_token_files(spark, output_dir)).drop("ids")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents with PII pseudonymized and a replacement count for each."""
    return pseudonymize(_read(spark, data_dir, "documents"), get_pseudonym_key(spark))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked, based on its own URL or an alternate URL."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("verdict", "host", "path")
    return filter_urls(_read(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    documents = _read(spark, data_dir, "documents")
    rules = learn_quality_rules(documents, _read_training_labels(spark, data_dir))
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return apply_quality_rules(documents, rules).select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component (0.9 similarity, three-word shingles)."""
    documents = _read(spark, data_dir, "documents")
    components = near_duplicate_components(documents, Similarity(words=3, percent=90))
    return components.select("doc_id", "n_shingles", "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark and which items match."""
    documents = _read(spark, data_dir, "documents")
    benchmark = _read(spark, data_dir, "benchmark")
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        _build_pieces(_read(spark, data_dir, "documents")).drop("ids"), CONTEXT_TOKENS
    )


def keep_good_quality(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: drop documents rejected by a classifier trained on the labelled data in ``data_dir``.

    A text with no words gets the same score as any text with no known features.
    """
    scored = score_quality(_nest_row(documents), _train_quality_model(spark, data_dir))
    return scored.filter(col("score") >= MIN_QUALITY_SCORE).select("document.*")


def keep_one_per_group(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: deduplicate at 80% similarity on five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(documents, Similarity(words=5, percent=80))


def keep_uncontaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: drop documents with at least 5% benchmark word overlap. Null texts are kept."""
    overlap = find_benchmark_passages(
        _nest_row(documents), _read(spark, data_dir, "benchmark")
    )
    return overlap.filter(~is_contaminated()).select("document.*")


def hide_personal_data(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: pseudonymize PII. No rows are dropped, and null texts remain null."""
    pseudonymized = pseudonymize(_nest_row(documents), get_pseudonym_key(spark))
    updated_document = col("document").withField("text", col("text"))
    return pseudonymized.select(updated_document.alias("document")).select("document.*")


def pack_documents(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Stage: return each piece with its position in the training sequences and its token ids.

    Every row yields at least one piece; for a null or empty text it contains only the end token.
    """
    packed = pack_pieces(_build_pieces(documents), CONTEXT_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return ``spark.feedmill.pseudonyms.secret``, or warn and fall back to an insecure default."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        warnings.warn(
            f"without {PSEUDONYM_KEY_SETTING} anyone can undo pseudonyms", stacklevel=2
        )
    return (key or _INSECURE_DEFAULT_KEY).encode()


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = _read(spark, data_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", col("quality").alias("label"))


def _train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality_model(
        _read(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def _build_pieces(documents: DataFrame) -> DataFrame:
    tokenizer = tokenizer_path(TRAINING_TOKENIZER)
    pieces = _with_checksum(
        tokenize_and_split(documents, tokenizer, PACKED_END_ID, CONTEXT_TOKENS)
    )
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids")


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids"))


def _nest_row(documents: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so operators cannot overwrite its columns."""
    return documents.select("text", struct("*").alias("document"))
