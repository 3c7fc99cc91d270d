"""Near-duplicate detection using an exact similarity join on Jaccard distance.

Documents with identical shingle sets are reduced to one representative. Sets that share no
signature (``Similarity.signatures``) with another set cannot match and are pruned. The rest
are assigned to ``regions``, where the pivot join in ``metric_join`` and ``voronoi`` finds all
similarity edges. Only the texts of those candidate sets are shuffled. Joins on potentially skewed
keys use materialized tables so that adaptive query execution can split the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from feedmill.llm.batches import map_texts, text_as_bytes
from feedmill.llm.metric_join import (
    join_large_regions,
    join_small_regions,
    estimate_member_bytes,
)
from feedmill.llm.regions import assign_regions, refine_regions
from feedmill.llm.shingles import Similarity
from feedmill.operators.bloom import screen
from feedmill.operators.graphs import connected_components
from feedmill.workspace import materialize_table

TASK_BYTES = 2**22

_PROFILE_SCHEMA = "n_shingles long, fingerprint binary, signatures array<long>"


def near_duplicate_components(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id``, ``set_id`` and ``row_key`` per document.
    ``component_id`` is the smallest id in the component, including the document's own, and is null
    only if all of its ids are null. ``set_id`` is the smallest id with an identical shingle set.
    ``row_key`` is ``document_key``. Texts without words match nothing, not even each other. No task
    holds much more than twice ``task_bytes`` of text.
    """
    profiles, edges = _similarity_join(documents, similarity, task_bytes, spanning=True)
    doc_ids = profiles.filter(col("n_shingles") > 0).select("fingerprint", "doc_id")
    labels = doc_ids.unionByName(
        edges.select("b.fingerprint", "a.id"), allowMissingColumns=True
    )
    min_ids = labels.groupBy("fingerprint").agg(
        F.min("doc_id"), F.min("id"), count("*")
    )
    duplicates = min_ids.toDF("fingerprint", "copy_id", "linked_id", "offers").filter(
        "offers > 1"
    )
    return profiles.join(materialize_table(duplicates), "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        least("doc_id", "copy_id", "linked_id").alias("component_id"),
        least("doc_id", "copy_id").alias("set_id"),
        "row_key",
    )


def similar_pairs(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Return each pair of distinct similar sets once, as ``first_id`` and the larger ``second_id``.

    Both are ``set_id`` values from ``near_duplicate_components``, so documents with identical
    shingle sets are not paired individually.
    """
    _, edges = _similarity_join(documents, similarity, task_bytes, spanning=False)
    pairs = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    return pairs.select("a.id", "b.id").toDF("first_id", "second_id")


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are kept unless connected
    to a row that has an id. Texts without words form singleton components, so they are also kept.
    """
    components = near_duplicate_components(documents, similarity)
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    key_stats = components.groupBy("row_key").agg(
        bool_and(is_canonical).alias("is_first"), count("*").alias("rows")
    )
    duplicate_keys = materialize_table(key_stats.filter("NOT is_first OR rows > 1"))
    keyed = documents.select(
        document_key().alias("row_key"), struct("*").alias("document")
    )
    candidates, unaffected = screen(keyed, "row_key", duplicate_keys)
    flagged = candidates.dropDuplicates(["row_key"]).join(
        duplicate_keys, "row_key", "left"
    )
    canonical = flagged.filter(~col("is_first").eqNullSafe(False))
    return unaffected.select("document.*").union(canonical.select("document.*"))


def document_key() -> Column:
    """Build a key from the id and a text hash, to distinguish rows with null or duplicate ids."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64(text_as_bytes()))
    )


def _similarity_join(
    documents: DataFrame, similarity: Similarity, task_bytes: int, spanning: bool
) -> tuple[DataFrame, DataFrame]:
    """Return all document profiles and the edges (``a``, ``b``) between similar shingle sets.

    Each endpoint holds a set's ``fingerprint`` and smallest ``id``. With ``spanning``, edges
    instead run from the set with a component's smallest id to the component's other sets.
    """

    def profile_texts(texts: pa.Array) -> Sequence:
        sets = similarity.sets(texts)
        fingerprints = [xxhash.xxh3_128_digest(shingles) for shingles in sets]
        return (
            list(map(len, sets)),
            fingerprints,
            list(map(similarity.signatures, sets)),
        )

    texts = documents.select("doc_id", document_key().alias("row_key"), text_as_bytes())
    sized = texts.withColumn("weight", estimate_member_bytes())
    keep_cols = ["doc_id", "row_key", "weight"]
    profiles = materialize_table(
        map_texts(sized, profile_texts, _PROFILE_SCHEMA, keep_cols)
    )
    candidates = materialize_table(_assign_candidate_regions(profiles))
    region_sizes = candidates.groupBy("region").agg(F.sum("weight").alias("weight"))
    oversized = materialize_table(
        region_sizes.filter(col("weight") > task_bytes).select("region")
    )

    def with_texts(sets: DataFrame) -> DataFrame:
        prefiltered, _ = screen(texts.drop("doc_id"), "row_key", sets)
        return prefiltered.dropDuplicates(["row_key"]).join(sets, "row_key")

    def join_small(sets: DataFrame) -> DataFrame:
        hosts = with_texts(sets).withColumn("host", lit(True))
        return join_small_regions(hosts, similarity, spanning)

    if not oversized.count():
        return profiles, join_small(candidates)
    small, large = (
        candidates.join(oversized, "region", how) for how in ("anti", "semi")
    )
    members = refine_regions(with_texts(large), similarity)
    edges = materialize_table(
        join_large_regions(members, similarity, spanning, task_bytes)
    )
    if spanning:
        nodes = edges.select(explode(array("a", "b")).alias("node")).distinct()
        edges = connected_components(nodes, edges).select("component", "node")
    return profiles, join_small(small).union(edges)


def _assign_candidate_regions(profiles: DataFrame) -> DataFrame:
    """Assign each candidate set a ``region`` and a ``node`` struct that sorts by its smallest id.

    ``row_key`` and ``weight`` come from the set's smallest document.
    """
    # A hash collision is harmless: the two sets just share a region.
    set_hash = xxhash64("fingerprint").alias("set_no")
    min_id = F.min("doc_id")
    regions = assign_regions(
        profiles.select(set_hash, explode("signatures").alias("key"))
    )
    node = struct(min_id.isNull().alias("no_id"), min_id.alias("id"), "fingerprint")
    smallest_doc = F.min(struct("weight", "row_key"))
    sets = profiles.groupBy("fingerprint").agg(
        node.alias("node"), smallest_doc.alias("document")
    )
    return (
        sets.select(set_hash, "node", "document.*")
        .join(regions, "set_no")
        .drop("set_no")
    )
