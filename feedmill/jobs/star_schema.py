"""Normalize impressions into a star schema: a narrow fact table and id-to-name dimension tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from feedmill.operators.checksums import require_same_rows
from feedmill.operators.lookups import prepare_lookup
from feedmill.sources.warehouse import impression_table_schema

# Maps each dimension to its name column. The key column is ``<dimension>_id``.
NAME_COLUMNS = {
    "country": "country_name",
    "region": "region_name",
    **{
        name: name
        for name in ("metro", "city", "postal_code", "browser", "os", "bandwidth")
    },
}

_MEMBER_SCHEMA = (
    "member_id string, member_name string, impressions bigint, deviating_rows bigint, "
    "first_seen timestamp_ntz, last_seen timestamp_ntz, dimension string"
)


def extract_dimensions(impressions: DataFrame, folder: str) -> None:
    """Write ``members`` (partitioned by dimension) and ``facts`` to a new folder and verify them.

    An id's canonical name is its most frequent one; ties go to the name that sorts first. In the
    fact table, each name column is replaced by ``<dimension>_deviation``, which is null unless the
    row's name differs from the canonical one. It is a struct because that name may itself be null.
    """
    spark = impressions.sparkSession
    _build_dimension_members(impressions).write.partitionBy("dimension").parquet(
        f"{folder}/members"
    )
    add_canonical_names = _build_canonical_name_lookup(spark, folder)
    deviations = {
        f"{dimension}_deviation": when(
            ~col(name_col).eqNullSafe(col(f"usual_{name_col}")),
            struct(col(name_col).alias("name")),
        )
        for dimension, name_col in NAME_COLUMNS.items()
    }
    fact_cols = impressions.drop(*NAME_COLUMNS.values()).columns
    facts = (
        add_canonical_names(impressions)
        .withColumns(deviations)
        .select(*fact_cols, *deviations)
    )
    facts.write.parquet(f"{folder}/facts")
    restored = _restore_names(
        add_canonical_names(spark.read.parquet(f"{folder}/facts"))
    )
    require_same_rows(impressions, restored, f"the facts and dimensions in {folder}")


def read_members(spark: SparkSession, folder: str) -> DataFrame:
    """Read each dimension's ids with their canonical names and total and deviating row counts."""
    members = spark.read.schema(_MEMBER_SCHEMA).parquet(f"{folder}/members")
    return members.select("dimension", *members.drop("dimension").columns)


def restore_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct the original impressions from the output of ``extract_dimensions``."""
    return _restore_names(
        _build_canonical_name_lookup(spark, folder)(
            spark.read.parquet(f"{folder}/facts")
        )
    )


def _build_dimension_members(impressions: DataFrame) -> DataFrame:
    member_structs = [
        struct(
            lit(dimension).alias("dimension"),
            col(f"{dimension}_id").cast("string").alias("member_id"),
            col(name_col).alias("name"),
        )
        for dimension, name_col in NAME_COLUMNS.items()
    ]
    name_stats = (
        impressions.select("event_time", inline(array(*member_structs)))
        .dropna(subset=["member_id"])
        .groupBy("dimension", "member_id", "name")
        .agg(count("*"), F.min("event_time"), F.max("event_time"))
        .toDF("dimension", "member_id", "name", "rows", "first_seen", "last_seen")
    )
    canonical = F.min(struct(col("name").isNull(), -col("rows"), "name", "rows"))
    return name_stats.groupBy("dimension", "member_id").agg(
        canonical["name"].alias("member_name"),
        F.sum("rows").alias("impressions"),
        (F.sum("rows") - canonical["rows"]).alias("deviating_rows"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _build_canonical_name_lookup(
    spark: SparkSession, folder: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds each dimension's canonical name as ``usual_<name column>``."""
    members = read_members(spark, folder)
    schema = impression_table_schema()
    lookups = []
    for dimension, name_col in NAME_COLUMNS.items():
        join_key = f"{dimension}_id"
        dim_members = members.filter(col("dimension") == dimension)
        names = dim_members.select(
            col("member_id").try_cast(schema[join_key].dataType), "member_name"
        )
        lookups.append(
            prepare_lookup(names.toDF(join_key, f"usual_{name_col}"), join_key)
        )

    def add_canonical_names(df: DataFrame) -> DataFrame:
        for apply_lookup in lookups:
            df = apply_lookup(df)
        return df

    return add_canonical_names


def _restore_names(enriched_facts: DataFrame) -> DataFrame:
    name_exprs = {}
    for dimension, name_col in NAME_COLUMNS.items():
        deviation = col(f"{dimension}_deviation")
        name_exprs[name_col] = when(
            deviation.isNull(), col(f"usual_{name_col}")
        ).otherwise(deviation["name"])
    return enriched_facts.withColumns(name_exprs).select(
        *impression_table_schema().names
    )
