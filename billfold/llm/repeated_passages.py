"""Exact substring deduplication using sharded suffix arrays.

A corpus-wide suffix array does not fit on one machine, so the corpus is sharded by content:

1. Texts are split into overlapping segments so that identical substrings of the minimum length
   fall into segments with the same anchor. See ``segments`` for terminology.
2. Segments with a unique anchor contain no repeats. Identical segments are repeats in full, and
   are aggregated into one row with a count before the shuffle.
3. When distinct segments share an anchor, their text is fetched and shuffled to one task, which
   finds the repeated substrings with a suffix array.
4. Skewed anchors with too many segments are split using longer anchors until every group fits.

Every table here grows with the corpus, so none is broadcast and the plan is the same at any scale.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions import col, let
from billfold.llm.documents import (
    KEY_TYPE,
    SPANS_TYPE,
    covered_length,
    document_key,
    merge_spans,
    join_findings,
)
from billfold.llm.segments import split_into_segments, match_segments, merge_periods
from billfold.operators.joins import salted_join
from billfold.operators.sizing import get_shuffle_partitions
from billfold.storage.scratch import materialize, materialize_result

_SEGMENT_SCHEMA = (
    f"key {KEY_TYPE}, start int, windows int, lead int, anchor bigint, digest binary"
)
_RANGE_SCHEMA = f"key {KEY_TYPE}, start int, end int"
_MAX_WINDOW_BYTES = 2**19
_SPLIT_FACTOR = 8


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, stride: int = 16, max_segments: int = 1024
) -> DataFrame:
    """Find all bytes covered by a substring of length ``min_bytes`` that occurs more than once.

    Texts are processed as UTF-8. Substrings never cross document boundaries; occurrences may be in
    the same document and may overlap. Every occurrence is reported, including the first.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (zero-based byte offsets, end exclusive) and the remaining bytes as ``kept``. Null
    text is treated as empty. Duplicate rows count as repeats of each other, and a null or duplicate
    ``doc_id`` does not affect matching.

    ``stride`` is the number of bytes per suffix array symbol, and ``max_segments`` limits the
    segments sent to a task per anchor. Neither changes the result.
    """
    joined = join_findings(
        docs, _find_repeated_spans(docs, min_bytes, stride, max_segments)
    )
    text = F.coalesce("row.text", F.lit(""))
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    return joined.select(
        "row.doc_id",
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        covered_length(spans).alias("n_removed"),
        spans.alias("spans"),
        F.array_join(_text_outside_spans(text, spans), "").cast("binary").alias("kept"),
    )


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, stride: int = 16, max_segments: int = 1024
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_passages``, preserving all columns.

    Partially removed characters are dropped entirely, as are documents left with only whitespace.
    The ``n_chars`` column, if present, is recomputed from the new text. Documents without a
    repeated passage are unchanged, including null and empty ones.
    """
    joined = join_findings(
        docs, _find_repeated_spans(docs, min_bytes, stride, max_segments)
    )
    valid_fragments = F.transform(
        _text_outside_spans(F.col("row.text"), F.col("spans")),
        lambda piece: F.coalesce(
            F.try_validate_utf8(piece), F.btrim(F.make_valid_utf8(piece), F.lit("�"))
        ),
    )
    text = F.col("rest")
    cleaned = joined.select("row", F.array_join(valid_fragments, "").alias("rest"))
    updates = {"text": text, "n_chars": F.length(text)}
    row = F.col("row")
    for name in updates.keys() & docs.columns:
        new_value = updates[name].cast(docs.schema[name].dataType)
        row = row.withField(name, F.coalesce(new_value, F.col("row")[name]))
    return (
        cleaned.filter(text.isNull() | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def _text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings outside the spans. Their boundaries may split multi-byte characters."""

    def extract_fragments(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(data)))
        return F.zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )

    return let(text.cast("binary"), extract_fragments)


def _find_repeated_spans(
    docs: DataFrame, window: int, stride: int, max_segments: int
) -> DataFrame:
    """Compute and materialize the repeated ``spans`` for each document ``key`` that has any."""
    if not 1 <= window <= _MAX_WINDOW_BYTES or stride < 1 or max_segments < 1:
        raise ValueError(
            f"sizes must be positive, and min_bytes at most {_MAX_WINDOW_BYTES}"
        )
    # A window must contain a full block regardless of its start offset.
    stride = min(stride, (window + 1) // 2)
    texts = docs.select(document_key(), "text")

    def compute_spans() -> DataFrame:
        ranges = _find_repeated_ranges(texts, window, stride, max_segments)
        return merge_spans(reduce(DataFrame.unionByName, ranges))

    return materialize_result(docs.sparkSession, compute_spans, "repeats")


def _find_repeated_ranges(
    texts: DataFrame, window: int, stride: int, max_segments: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of byte ranges whose union covers exactly the repeated windows."""
    spark = texts.sparkSession
    segments = materialize_result(
        spark, lambda: _find_segments_with_shared_anchors(texts, window), "shared"
    )
    end = (col("start") + col("windows") + (window - 1)).alias("end")
    # The number of possible offsets of a window relative to its anchor.
    n_offsets = window
    while True:
        deduped = materialize(_deduplicate_segments(segments), "different")
        duplicate_keys = deduped.filter(col("copies") > 1).select("anchor", "digest")
        duplicates = salted_join(
            segments, duplicate_keys, ["anchor", "digest"], "left_semi"
        )
        yield duplicates.select("key", "start", end)

        is_skewed = (col("rivals") > max_segments) & F.lit(n_offsets > 1)
        unresolved = (
            deduped.groupBy("anchor")
            .agg(F.count("*").alias("rivals"), F.min("copies").alias("fewest"))
            .filter((col("rivals") > 1) & (col("fewest") == 1))
            .select("anchor", is_skewed.alias("crowded"))
        )
        candidates = salted_join(
            deduped.drop("digest", "copies"), unresolved, ["anchor"], "inner"
        )
        if "content" not in candidates.columns:
            candidates = _fetch_content(candidates, texts, window)
        candidates = materialize(candidates, "rivals")
        yield (
            candidates.filter(~col("crowded"))
            .repartition(get_shuffle_partitions(spark), "anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(
                partial(match_segments, window=window, stride=stride), _RANGE_SCHEMA
            )
        )

        skewed_segments = candidates.filter(col("crowded"))
        if skewed_segments.isEmpty():
            return
        n_offsets = max(n_offsets // _SPLIT_FACTOR, 1)
        segments = materialize(_split(skewed_segments, window, n_offsets), "split")


def _find_segments_with_shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return the segments that share an anchor with at least one other segment."""
    segmented = texts.mapInArrow(
        lambda batches: map(merge_periods, split_into_segments(batches, window)),
        _SEGMENT_SCHEMA,
    )
    segments = materialize(segmented, "segments")
    shared_anchors = (
        segments.groupBy("anchor").count().filter(col("count") > 1).select("anchor")
    )
    return salted_join(segments, shared_anchors, ["anchor"], "left_semi")


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first segment per anchor and digest, with the occurrence count as ``copies``."""
    value_columns = [
        name for name in segments.columns if name not in ("anchor", "digest")
    ]
    return (
        segments.groupBy("anchor", "digest")
        .agg(
            F.min(F.struct(*value_columns)).alias("first"), F.count("*").alias("copies")
        )
        .select("first.*", "anchor", "digest", "copies")
    )


def _fetch_content(segments: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Add each segment's bytes as ``content``, processing each document once."""
    segments_by_doc = segments.groupBy("key").agg(
        F.collect_list(F.struct(*segments.drop("key").columns)).alias("wanted")
    )

    def add_content(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda segment: segment.withField(
                "content",
                data.substr(segment["start"] + 1, segment["windows"] + (window - 1)),
            ),
        )

    # Deduplicate by key, or each duplicate row would resend its segments to their anchors' tasks.
    joined = texts.join(segments_by_doc.hint("merge"), "key").dropDuplicates(["key"])
    return joined.select("key", F.inline(let(col("text").cast("binary"), add_content)))


def _split(segments: DataFrame, window: int, n_offsets: int) -> DataFrame:
    """Split segments so that each part's windows start within ``n_offsets`` bytes of each other.

    Split points are at fixed offsets from the anchor, so identical windows still share an anchor.
    Each part's new anchor is derived from the substring that all its windows must have in common.
    """
    min_lead = col("lead") - col("windows") + 1
    bucket_starts = F.sequence(
        min_lead - min_lead % n_offsets, col("lead"), F.lit(n_offsets)
    )
    lead = F.least(col("lead"), col("cell") + (n_offsets - 1))
    n_windows = lead - F.greatest(min_lead, col("cell")) + 1
    overlap = col("content").substr(
        col("lead") - col("cell") + 1, F.lit(window - n_offsets + 1)
    )
    content = col("content").substr(col("lead") - lead + 1, n_windows + (window - 1))
    return segments.withColumn("cell", F.explode(bucket_starts)).select(
        "key",
        (col("start") + col("lead") - lead).alias("start"),
        n_windows.alias("windows"),
        lead.alias("lead"),
        F.xxhash64("anchor", "cell", overlap).alias("anchor"),
        F.unhex(F.sha2(content, 256)).alias("digest"),
        content.alias("content"),
    )
