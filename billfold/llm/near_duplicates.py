"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a HyperMinHash sketch per document. Identical shingle sets collapse into one *node*.
2. Split the sketches into LSH bands. Nodes that match on a band share a *bucket*.
3. Compare each bucket's members with its most central one, the *pivot*, instead of pairwise. Each
   comparison estimates the similarity from the sketches, then verifies it on the full sets.
4. A bucket is resolved if its non-pivot members end up in one component. Members of unresolved
   buckets go through the exact search in ``missing_links``, so no bucket is ever truncated.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import col
from billfold.llm import hyperminhash, missing_links
from billfold.llm.batches import to_byte_arrays, chunks
from billfold.llm.documents import KEY_TYPE, document_key, join_findings
from billfold.llm.jaccard import JaccardSimilarity
from billfold.operators.graphs import connected_components
from billfold.operators.joins import salted_join
from billfold.storage.scratch import materialize, materialize_result

_SKETCHES = f"key {KEY_TYPE}, size bigint, digest binary, registers binary"
# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5
_FIRST_BUDGET = 64
_BUDGET_GROWTH = 16


def find_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Assign each document to its connected component in the near-duplicate graph.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in
    the group) and ``kept`` (whether the row has that ID). Text that is null or has no words has an
    empty shingle set and no matches. Rows with duplicate IDs are each evaluated on their own text.
    Null IDs sort last, so ``component_id`` is null only if every ID in the group is null.
    """
    return _find_duplicate_groups(docs, similarity).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        F.col("keeper.doc_id").alias("component_id"),
        F.col("key.doc_id").eqNullSafe(F.col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Deduplicate to one row per ``find_near_duplicates`` group, preserving all columns.

    Keeps the row with the smallest ID. Ties on both ID and text are broken arbitrarily.
    """
    dedup_flags = (
        _find_duplicate_groups(docs, similarity)
        .groupBy("key", (col("key") == col("keeper")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
        .drop("count")
    )
    joined = join_findings(docs, dedup_flags)
    retained = joined.filter(col("stays").isNull()).select("row")
    if not dedup_flags.filter(col("stays")).isEmpty():
        deduplicated = (
            joined.filter(col("stays")).groupBy("key").agg(F.first("row").alias("row"))
        )
        retained = retained.unionByName(deduplicated.select("row"))
    return retained.select("row.*")


def _find_duplicate_groups(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Materialize each row's ``key``, set ``size`` and its group's canonical key (``keeper``)."""
    texts = docs.select(document_key(), "text")

    def build_groups() -> DataFrame:
        sketch_fn = partial(_sketch_texts, similarity=similarity)
        sketches = materialize(texts.mapInArrow(sketch_fn, _SKETCHES), "sketches")
        grouped = sketches.filter(col("size") > 0).groupBy(
            "digest", "size", "registers"
        )
        distinct_sets = grouped.agg(_min_key_by_id()).withColumn(
            "node", F.monotonically_increasing_id()
        )
        nodes = materialize(distinct_sets, "nodes")

        labelled = _with_component(nodes, _find_components(nodes, texts, similarity))
        labelled = labelled.select("node", "component", "digest", "key")
        canonical_keys = labelled.groupBy("component").agg(
            _min_key_by_id().alias("keeper")
        )
        canonical_by_digest = salted_join(
            labelled, canonical_keys, ["component"], "inner"
        ).select("digest", "keeper")
        return salted_join(sketches, canonical_by_digest, ["digest"], "left").select(
            "key", "size", F.coalesce("keeper", "key").alias("keeper")
        )

    return materialize_result(docs.sparkSession, build_groups, "groups")


def _min_key_by_id() -> Column:
    """Return an aggregate that selects the ``key`` with the smallest ID, nulls last."""
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"].alias("key")


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Set each row's ``component`` from its ``node``. Isolated nodes use their own node ID."""
    # dropDuplicates tells Spark the join key is unique, so it can skip the join for bucket counts.
    joined = df.drop("component").join(
        components.dropDuplicates(["node"]), "node", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "node"))


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    members = materialize_result(
        nodes.sparkSession, lambda: _find_shared_buckets(nodes, similarity)
    )
    candidate_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    with_text = texts.join(candidate_nodes.hint("merge"), "key").dropDuplicates(["key"])
    candidates = materialize(
        with_text.select("node", "size", "registers", "text"), "suspects"
    )

    non_pivots = members.filter(col("node") != col("pivot"))
    edges = _verify_candidate_pairs(
        non_pivots.select("pivot", "node").toDF("a", "b"), candidates, similarity
    )
    # Edges are partitioned by ``b``, so swap the endpoints to colocate each pivot's edges.
    components = materialize(connected_components(edges.toDF("b", "a")), "components")

    non_pivots = _with_component(non_pivots, components)
    unresolved_buckets = missing_links.find_multi_component_buckets(non_pivots)
    unresolved = salted_join(
        non_pivots, unresolved_buckets, ["bucket"], "left_semi"
    ).select("node", "component")
    candidates = materialize(
        candidates.join(unresolved.distinct().hint("merge"), "node"), "unsettled"
    )
    return (
        components
        if candidates.isEmpty()
        else _merge_linked_components(components, candidates, similarity)
    )


def _merge_linked_components(
    components: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Find the remaining edges between unresolved nodes and merge the components they connect."""
    entries = missing_links.build_prefix_entries(candidates, similarity)
    budget = _FIRST_BUDGET
    while not (
        entries_with_stats := missing_links.with_bucket_stats(entries)
    ).isEmpty():
        pairs = missing_links.generate_candidate_pairs(
            entries_with_stats, budget, similarity
        )
        if not (
            edges := _verify_candidate_pairs(pairs, candidates, similarity)
        ).isEmpty():
            component_edges = components.select("node", "component").toDF("a", "b")
            components = materialize(
                connected_components(component_edges.unionByName(edges)), "components"
            )
        pending = entries_with_stats.filter(col("outsiders") > budget).select(
            *missing_links.ENTRY
        )
        if pending.isEmpty():
            break
        entries = _with_component(pending, components)
        budget = budget * _BUDGET_GROWTH
    return components


def _find_shared_buckets(nodes: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    """Return ``node``, ``bucket`` and ``pivot`` for each member of a multi-node LSH bucket.

    The pivot is the member whose buckets have the largest total size. Among variants of one text
    it is the least modified, and therefore matches the most other members.
    """
    width = hyperminhash.choose_band_width(similarity.threshold, similarity.miss_chance)
    banded = nodes.select("node", "registers").mapInArrow(
        partial(_band_sketches, width=width), "node bigint, bucket bigint"
    )
    banded = materialize(banded, "bands")
    shared_buckets = banded.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("company")
    members = salted_join(banded, shared_buckets, ["bucket"], "inner").select(
        "node", "bucket", centrality
    )
    members = materialize(members, "members")
    most_central = F.max(F.struct("company", "node"))["node"]
    pivots = members.groupBy("bucket").agg(most_central.alias("pivot"))
    return salted_join(members.drop("company"), pivots, ["bucket"], "inner")


def _verify_candidate_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Materialize the node pairs (``a``, ``b``) that meet the similarity threshold.

    Both joins are plain sort-merge joins with both sides shuffled, so Spark can split the
    partitions of skewed nodes.
    """
    pairs = pairs.distinct()
    payload_cols = ("size", "registers", "text")
    for side in "ba":
        renamed = candidates.select("node", *payload_cols).toDF(
            side, *(f"{name}_{side}" for name in payload_cols)
        )
        pairs = pairs.join(renamed.hint("merge"), side)
    edges = pairs.mapInArrow(
        partial(_filter_by_exact_similarity, similarity=similarity),
        "a bigint, b bigint",
    )
    return materialize(edges, "links")


def _decode_registers(encoded: pa.Array) -> np.ndarray:
    return (
        to_byte_arrays(encoded).values.view(np.uint16).reshape(-1, hyperminhash.BUCKETS)
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        shingle_sets = similarity.hashed_sets(chunk["text"])
        doc_hashes = np.split(shingle_sets.values, shingle_sets.bounds[1:-1])
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "size": shingle_sets.lengths,
                "digest": [
                    hashlib.blake2b(hashes, digest_size=16).digest()
                    for hashes in doc_hashes
                ],
                "registers": [
                    row.tobytes() for row in hyperminhash.sketch(shingle_sets)
                ],
            }
        )


def _band_sketches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "registers"):
        keys = hyperminhash.compute_band_keys(
            _decode_registers(chunk["registers"]), width
        )
        nodes = chunk["node"].to_numpy().repeat(keys.shape[1])
        yield pa.record_batch({"node": nodes, "bucket": keys.ravel()})


def _is_likely_similar(pairs: pa.RecordBatch, threshold: float) -> np.ndarray:
    """Check whether each estimate, plus its error margin and one bucket, meets the threshold."""
    estimates, n_buckets = hyperminhash.estimate_similarity(
        _decode_registers(pairs["registers_a"]),
        _decode_registers(pairs["registers_b"]),
        pairs["size_a"].to_numpy(),
        pairs["size_b"].to_numpy(),
    )
    std_errors = np.sqrt(threshold * (1 - threshold) / n_buckets)
    return estimates + _STANDARD_ERRORS * std_errors + 1 / n_buckets >= threshold


def _filter_by_exact_similarity(
    batches: Iterator[pa.RecordBatch], similarity: JaccardSimilarity
) -> Iterator[pa.RecordBatch]:
    """Verify likely pairs on their exact shingle sets, so hash collisions cannot create edges."""
    pivot, pivot_set = None, set()
    for chunk in chunks(batches, "registers_a"):
        pairs = chunk.filter(_is_likely_similar(chunk, similarity.threshold))
        match_mask = []
        for node, text_a, text_b in zip(
            pairs["a"].to_pylist(), pairs["text_a"], pairs["text_b"]
        ):
            if node != pivot:
                pivot = node
                pivot_set = similarity.exact_set(text_a.as_buffer().to_pybytes())
            other_set = similarity.exact_set(text_b.as_buffer().to_pybytes())
            overlap = len(pivot_set & other_set)
            match_mask.append(
                similarity.reached(overlap, len(pivot_set) + len(other_set) - overlap)
            )
        yield pairs.select(["a", "b"]).filter(np.array(match_mask, bool))
