"""Dimension lookups that return exactly one row per fact, even with duplicate or missing keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_list,
    concat_ws,
    expr,
    floor,
    get,
    lit,
    max_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedmill.operators.joins import JoinSide, join_unique
from feedmill.operators.ordering import row_index
from feedmill.operators.records import column
from feedmill.workspace import materialize

VERSIONS_PER_PAGE = 64

_KEY_BUCKETS = 2**16


class OnMiss(Enum):
    """How a lookup handles a fact whose join key is null or missing from the dimension."""

    NULL = "null"
    BLANK = "blank"
    FAIL = "fail"


def unique_by_key(
    rows: DataFrame, keys: Sequence[str], latest_by: str | None = None
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``latest_by``.

    Without ``latest_by``, keep the greatest row, comparing non-key columns in order. Uses an
    aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    if not value_cols:
        return rows.distinct()
    if latest_by:
        agg_exprs = [
            max_by(column(name), column(latest_by)).alias(name) for name in value_cols
        ]
    else:
        max_row = F.max(struct(*map(column, value_cols)))
        agg_exprs = [max_row[name].alias(name) for name in value_cols]
    return (
        rows.groupBy(*map(column, keys))
        .agg(*agg_exprs)
        .select(*map(column, rows.columns))
    )


def lookup(
    facts: DataFrame, dimension: DataFrame, *keys: str, **options: object
) -> DataFrame:
    """Add a dimension's columns to each fact. See ``prepare_lookup`` for the arguments."""
    return prepare_lookup(dimension, *keys, **options)(facts)


def prepare_lookup(
    dimension: DataFrame,
    fact_key: str,
    dimension_key: str | None = None,
    *,
    latest_by: str | None = None,
    on_miss: OnMiss = OnMiss.NULL,
    found: str | None = None,
    aggregated: bool = False,
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds a dimension's columns to facts and is reusable across batches.

    Join keys are compared exactly, and null keys never match. The dimension is deduplicated by
    keeping the greatest ``latest_by`` per key; that column is omitted from the output. The
    dimension key is included if its name differs from ``fact_key``, and other dimension columns
    replace fact columns of the same name. ``OnMiss.BLANK`` fills in '' for unmatched facts but
    preserves nulls in matched rows. ``found`` names a boolean output column that flags matches.

    The dimension is sized and joined as a ``JoinSide``. Set ``aggregated`` for facts that have
    just been grouped by their keys: they are shuffled anyway and their hot keys are already
    aggregated, so adaptive query execution picks the join strategy from runtime statistics.
    """
    dimension_key = dimension_key or fact_key
    excluded_cols = {latest_by, fact_key if dimension_key == fact_key else None}
    lookup_cols = [name for name in dimension.columns if name not in excluded_cols]
    non_null_df = dimension.filter(column(dimension_key).isNotNull())
    lookup_df = unique_by_key(non_null_df, [dimension_key], latest_by).select(
        column(dimension_key).alias("_key"),
        lit(True).alias("_hit"),
        *map(column, lookup_cols),
    )
    join_side = None if aggregated else JoinSide(lookup_df)
    is_matched = col("_hit").isNotNull()

    def apply_lookup(facts: DataFrame) -> DataFrame:
        probe_df = facts.withColumn("_key", column(fact_key)).drop(*lookup_cols)
        if aggregated:
            joined_df = probe_df.join(lookup_df, "_key", "left")
        else:
            joined_df = join_side.join_to(probe_df, ["_key"])
        if on_miss is OnMiss.BLANK:
            joined_df = joined_df.withColumns(
                {
                    name: when(is_matched, column(name)).otherwise("")
                    for name in lookup_cols
                }
            )
        elif on_miss is OnMiss.FAIL:
            # Assert inside a filter so that column pruning cannot remove the check.
            message = concat_ws(
                " ", lit(f"no match for {fact_key}"), expr("string(_key)")
            )
            joined_df = joined_df.filter(assert_true(is_matched, message).isNull())
        if found:
            joined_df = joined_df.withColumn(found, is_matched)
        return joined_df.drop("_key", "_hit")

    return apply_lookup


def lookup_as_of(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    valid_from: str,
) -> DataFrame:
    """Add ``version``: a struct of the key's latest version as of the fact's time, or null.

    ``versions`` must have one row per key and ``valid_from``. Short histories are collected into
    one sorted array per key, giving a many-to-one join that never sorts or fans out the facts.
    Long histories are split into pages, and a recursive lookup on the much smaller set of page
    start times first finds each fact's page. Only facts whose key shares a hash bucket with a
    long history use the paged lookup.
    """
    versions = materialize(versions)
    typed_keys = (col(key).try_cast(versions.schema[key].dataType) for key in keys)
    bucket = pmod(xxhash64(*typed_keys), lit(_KEY_BUCKETS))
    long_histories_df = (
        versions.groupBy(*keys).count().filter(col("count") > VERSIONS_PER_PAGE)
    )
    max_counts = dict(long_histories_df.groupBy(bucket).max("count").collect())
    if not max_counts:
        return _lookup_as_of_single_page(facts, versions, keys, time, valid_from)

    page_col = f"_page_of_{max(max_counts.values())}"
    is_paged = bucket.isin(sorted(max_counts))
    indexed_df = row_index(versions.filter(is_paged), [*keys, valid_from], page_col)
    paged_df = indexed_df.withColumn(page_col, floor(col(page_col) / VERSIONS_PER_PAGE))
    page_starts_df = paged_df.groupBy(*keys, page_col).agg(
        F.min(valid_from).alias(valid_from)
    )
    paged_facts_df = (
        lookup_as_of(facts.filter(is_paged), page_starts_df, keys, time, valid_from)
        .withColumn(page_col, col("version")[page_col])
        .drop("version")
    )
    unpaged_df = _lookup_as_of_single_page(
        facts.filter(~is_paged), versions.filter(~is_paged), keys, time, valid_from
    )
    return unpaged_df.unionByName(
        _lookup_as_of_single_page(
            paged_facts_df, paged_df, [*keys, page_col], time, valid_from
        ).drop(page_col)
    )


def _lookup_as_of_single_page(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    valid_from: str,
) -> DataFrame:
    """Run the as-of lookup for keys with at most ``VERSIONS_PER_PAGE`` versions."""
    value_cols = [name for name in versions.columns if name not in (*keys, valid_from)]
    versions_desc = sort_array(collect_list(struct(valid_from, *value_cols)), asc=False)
    pages_df = versions.groupBy(*keys).agg(versions_desc.alias("_versions"))
    candidates = F.filter("_versions", lambda version: version[valid_from] <= col(time))
    return (
        join_unique(facts, pages_df, keys)
        .withColumn("version", get(candidates, 0))
        .drop("_versions")
    )
