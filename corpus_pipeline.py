"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedmill.llm import plans
from feedmill.sources.warehouse import table_path
from feedmill.workspace import materialize_table

STAGES = [
    ("quality_classifier", plans.keep_good_quality),
    ("near_duplicates", plans.keep_one_per_group),
    ("decontamination", plans.keep_uncontaminated),
    ("pseudonyms", plans.hide_personal_data),
    ("packing", plans.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline and return the packed chunks of the documents that pass every stage.

    Each stage's output is materialized as Parquet under ``spark.checkpoint.dir`` and read back
    by the next stage, so losing an executor never recomputes an earlier stage.
    """
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
