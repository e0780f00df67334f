"""Streaming deduplication of files and billing lines resent by publishers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import SEQ, col
from billfold.sources.landing import (
    ACCEPTED,
    validate_files,
    find_unstreamed_files,
    with_digest,
)
from billfold.sources.schemas import EXPORT_DATE
from billfold.storage.keyed_table import KeyedTable
from billfold.storage.publish import read_back, replace_slice
from billfold.storage.scratch import materialize
from billfold.streaming.runner import (
    StreamJob,
    build_batch_writer,
    merge_idempotently,
    start,
)


def stream_distinct_lines(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Append deduplicated billing lines to the ``lines`` table, however late duplicates arrive.

    Duplicates match on every column except ``seq`` and ``export_date``. This uses an aggregation
    rather than ``dropDuplicates``, which would shuffle all duplicates of a line to one task. A
    line is new if all its occurrences are in a single micro-batch.
    """
    dedup_columns = [name for name in lines.columns if name not in (SEQ, EXPORT_DATE)]
    # In a stream this is the checkpointed batch start time: the same for all rows and on replay.
    timestamped_df = lines.withColumn("batch_time", F.current_timestamp())
    deduplicated_df = timestamped_df.groupBy(*dedup_columns).agg(
        F.min(SEQ).alias(SEQ),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    new_df = deduplicated_df.filter(col("is_new")).select(SEQ, *dedup_columns)
    path = f"{output_dir}/lines"
    writer = build_batch_writer(
        new_df, lambda df, batch_id: replace_slice(df, path, "batch", batch_id)
    )
    query = start(writer, output_dir, "lines", interval)
    return StreamJob([query], lambda: read_back(new_df, path))


def stream_file_intake(
    files: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Validate incoming files and record them in ``register``, deduplicated by content.

    The register has one row per publisher and digest, with the earliest delivery's metadata and a
    delivery count. Rejected and empty files are registered too, and listed in ``quarantine``.
    """
    register = KeyedTable(
        files.sparkSession, f"{output_dir}/register", ["publisher", "digest"]
    )
    empty_files = KeyedTable(
        files.sparkSession, f"{output_dir}/empty_files", ["file_id"]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if (
            unstreamed_df := find_unstreamed_files(files, batch.sparkSession)
        ) is not None:
            batch = batch.unionByName(
                _filter_unseen_files(batch_id, unstreamed_df, empty_files)
            )
        validated_df = materialize(validate_files(with_digest(batch)), "verdicts")
        rejected_df = validated_df.filter(col("status") != ACCEPTED)
        replace_slice(rejected_df, f"{output_dir}/quarantine", "batch", batch_id)
        landed_at = col("landed_at")
        entries = validated_df.withColumns(
            {
                "first_landed": landed_at,
                "last_landed": landed_at,
                "deliveries": F.lit(1),
            }
        )
        merge_idempotently(
            register, _combine_entries(entries), _combine_entries, batch_id
        )

    query = start(
        build_batch_writer(files, write_batch), output_dir, "register", interval
    )
    return StreamJob([query], register.read)


def _filter_unseen_files(batch: int, files: DataFrame, seen: KeyedTable) -> DataFrame:
    """Record and return files not seen in earlier batches. A replay returns the same files."""
    if seen.notes.get("batch") != batch:
        new_df = (
            files.join(seen.matching(files), "file_id", "left_anti")
            if seen.exists
            else files
        )
        seen.upsert(new_df.withColumn("batch", F.lit(batch)), batch=batch)
    return seen.matching(files).filter(col("batch") == batch).drop("batch")


def _combine_entries(entries: DataFrame) -> DataFrame:
    earliest = F.min(
        F.struct("first_landed", "file_id", "file_name", "status", "data_rows")
    )
    return entries.groupBy("publisher", "digest").agg(
        *[
            earliest[name].alias(name)
            for name in ("file_id", "file_name", "first_landed")
        ],
        F.max("last_landed").alias("last_landed"),
        F.sum("deliveries").alias("deliveries"),
        *[earliest[name].alias(name) for name in ("status", "data_rows")],
    )
