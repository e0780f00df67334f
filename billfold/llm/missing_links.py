"""Exact prefix-filtered search for cross-component edges missed by the pivot comparisons.

Shingles are sorted by ascending frequency. Two sets have no overlap before their first common
shingle, so to meet the threshold it must fall in the prefix of both. Each node therefore gets an
*entry* in the *bucket* of each prefix shingle, where ``shared`` is an upper bound on the overlap
from that shingle onward. Documents that only quote the same passage, and outliers around a large
near-duplicate cluster, have rare shingles in their prefixes and never reach the hot buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import col
from billfold.llm.batches import chunks
from billfold.llm.jaccard import JaccardSimilarity
from billfold.operators.joins import salted_join
from billfold.storage.scratch import materialize

ENTRY = ("bucket", "node", "component", "size", "shared")

_TILE_SIDE = 256


def find_multi_component_buckets(members: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return each ``bucket`` that spans more than one ``component``, with the given aggregates."""
    is_multi_component = (F.min("component") != F.max("component")).alias("mixed")
    return (
        members.groupBy("bucket")
        .agg(is_multi_component, *agg_exprs)
        .filter("mixed")
        .drop("mixed")
    )


def build_prefix_entries(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Build prefix index entries from nodes with ``text`` and ``component`` columns.

    An entry is pruned if it cannot meet the threshold even in the best case: a match with maximum
    overlap and the fewest non-overlapping shingles of any node in the bucket.
    """
    postings = nodes.select("node", "component", "size", "text").mapInArrow(
        partial(_explode_shingles, similarity=similarity),
        "node bigint, component bigint, size bigint, bucket bigint",
    )
    postings = materialize(postings, "postings")
    frequencies = find_multi_component_buckets(
        postings, F.count("*").alias("frequency")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("frequency"), "bucket")
    entries = (
        salted_join(postings, frequencies, ["bucket"], "inner")
        .withColumn("shared", F.row_number().over(frequency_window).cast("bigint"))
        .filter(similarity.reached(col("shared"), col("size")))
    )
    entries = materialize(entries.select(*ENTRY), "early")

    n_unshared = col("size") - col("shared")
    bucket_mins = find_multi_component_buckets(
        entries, F.min("size").alias("least_size"), F.min(n_unshared).alias("least_own")
    )
    min_union_size = col("size") + F.greatest(
        "least_own", col("least_size") - col("shared")
    )
    with_bounds = salted_join(entries, bucket_mins, ["bucket"], "inner")
    return with_bounds.filter(similarity.reached(col("shared"), min_union_size)).select(
        *ENTRY
    )


def with_bucket_stats(entries: DataFrame) -> DataFrame:
    """Add each bucket's ``members`` count, ``largest`` component and ``outsiders`` count.

    Outsiders are members outside the largest component. Every missing edge has an outsider as an
    endpoint, so buckets without any are dropped.
    """
    entries = materialize(entries, "entries")
    bucket_stats = (
        entries.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("members"),
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )
    return materialize(
        salted_join(entries, bucket_stats, ["bucket"], "inner"), "census"
    )


def generate_candidate_pairs(
    entries: DataFrame, budget: int, similarity: JaccardSimilarity
) -> DataFrame:
    """Generate cross-component pairs (``a``, ``b``) whose similarity bound meets the threshold.

    Each bucket is allowed ``budget`` pairs per member. If it has at most that many outsiders, they
    are paired with all members and the bucket is complete. Otherwise they are paired with a sample
    of the members, which connects most of them to a component, and the bucket needs another pass.
    In both cases the join is partitioned into tiles of bounded size.
    """
    sample_fraction = F.least(budget / col("outsiders"), F.lit(1.0))
    n_tile_rows = F.ceil(col("members") * sample_fraction / _TILE_SIDE)
    n_tile_cols = F.ceil(col("outsiders") / _TILE_SIDE)

    def hash_node(salt: str, modulus: Column) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(salt)), modulus)

    def assign_tiles(
        df: DataFrame, side: str, row: Column, column: Column
    ) -> DataFrame:
        entry = F.struct("node", "component", "size", "shared").alias(side)
        return df.select("bucket", row.alias("row"), column.alias("column"), entry)

    def explode_range(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))

    sampled = entries.filter(hash_node(f"draw {budget}", col("outsiders")) < budget)
    outsiders = entries.filter(col("component") != col("largest"))
    a, b = F.col("a"), F.col("b")
    max_overlap = F.least(a["shared"], b["shared"])
    left = assign_tiles(
        sampled, "a", hash_node("row", n_tile_rows), explode_range(n_tile_cols)
    )
    right = assign_tiles(
        outsiders, "b", explode_range(n_tile_rows), hash_node("column", n_tile_cols)
    )
    return (
        left.join(right, ["bucket", "row", "column"])
        .filter(a["component"] != b["component"])
        .filter(similarity.reached(max_overlap, a["size"] + b["size"] - max_overlap))
        .select(a["node"].alias("a"), b["node"].alias("b"))
    )


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        shingle_sets = similarity.hashed_sets(chunk["text"])
        exploded = chunk.drop_columns(["text"]).take(shingle_sets.owners())
        yield exploded.append_column(
            "bucket", pa.array(shingle_sets.values.view(np.int64))
        )
