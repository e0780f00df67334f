"""Shared helpers for document DataFrames with ``doc_id`` and ``text`` columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def document_key() -> Column:
    """Build a join ``key`` that identifies documents even if ``doc_id`` is null or duplicated.

    Rows share a key only if both their ID and text match.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("key")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join documents to ``findings`` on ``key``, nesting each document in a ``row`` struct.

    The struct prevents name collisions between the caller's columns and those of ``findings``.
    Findings grow with the corpus, so they are never broadcast.
    """
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    return keyed_docs.join(findings.hint("merge"), "key", "left")


def clean_quality_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``quality`` per ``doc_id``, dropping null, invalid and conflicting labels."""
    return (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("quality").cast("int").alias("quality"),
            F.max("quality").alias("highest"),
        )
        .filter(F.col("quality") == F.col("highest"))
        .drop("highest")
    )


def merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent [``start``, ``end``) ranges into sorted ``spans`` per ``key``.

    Ranges are deduplicated before the shuffle, so heavily duplicated rows do not cause skew.
    """
    distinct_ranges = ranges.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )
    window_spec = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.max("opens_at").over(window_spec)
    return (
        distinct_ranges.select("key", F.inline("ranges"))
        .withColumn(
            "opens_at",
            F.when(F.col("start") <= prev_max_end, -1).otherwise(F.col("start")),
        )
        .select("key", span_start.alias("start"), "end")
        .groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end")))
            .cast(SPANS_TYPE)
            .alias("spans")
        )
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of an array of disjoint spans."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
