"""Train/test splitting and sampling of labelled documents for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the 20% test split. False for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % _FOLDS == 0, lit(False))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents as ``text``, ``label`` and a deterministic hash ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Rows with a null id or a label other than 0 or 1 are
    ignored, as are ids with conflicting labels. If an id has several texts, the minimum is used.
    Only the sampled ids are broadcast, so the corpus is not shuffled.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
    )
    sampled_labels = consistent_labels.orderBy("draw").limit(max_rows)
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled.groupBy("draw", "label").agg(F.min("text").alias("text"))
