"""Helpers for reading feeds as streams and writing them to tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from billfold.functions import SEQ
from billfold.operators.coercion import ColumnType
from billfold.sources.schemas import EXPORT_DATE, Table
from billfold.storage.keyed_table import KeyedTable
from billfold.storage.scratch import scratch_scope

BatchWriter = Callable[[DataFrame, int], None]

_STRICT_STORAGE_TYPES = {
    ColumnType.WHOLE: "bigint",
    ColumnType.NUMBER: "double",
    ColumnType.MONEY: "double",
}


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries and a ``read`` function for its table as of the latest batch."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, stop them all."""
        try:
            while not all(
                [query.awaitTermination(timeout=1) for query in self.queries]
            ):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def stored_schema(feed: Table) -> str:
    """Return a feed's Parquet schema. Fields are strings, except numeric ones in strict feeds."""
    types = _STRICT_STORAGE_TYPES if feed.strict else {}
    columns = [
        f"{field.name} {types.get(field.kind, 'string')}" for field in feed.fields
    ]
    return ", ".join([f"{SEQ} bigint", f"{EXPORT_DATE} date", *columns])


def watch_feed(
    spark: SparkSession, folder: str, feed: Table, **options: object
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream of the feed's lines.

    ``options`` such as ``maxBytesPerTrigger`` are passed to Spark's file source.
    """
    return spark.readStream.load(folder, "parquet", stored_schema(feed), **options)


def start(
    writer: DataStreamWriter, folder: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``.

    With an ``interval`` such as ``"5 minutes"``, it runs until stopped. Otherwise it processes all
    available data and terminates, which suits scheduled runs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{folder}/_progress/{name}"
    )


def build_batch_writer(stream: DataFrame, write_batch: BatchWriter) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each batch's new or updated rows and ID."""

    def write_with_cleanup(df: DataFrame, batch_id: int) -> None:
        with scratch_scope(df.sparkSession):
            write_batch(df, batch_id)

    return stream.writeStream.outputMode("update").foreachBatch(write_with_cleanup)


def build_upsert_writer(totals: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts a streaming aggregate. Replaying a batch is idempotent."""
    return build_batch_writer(
        totals, lambda df, batch_id: table.upsert(df, batch=batch_id)
    )


def merge_idempotently(
    table: KeyedTable,
    updates: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Merge a batch's aggregates into a table, unless they were committed before a restart."""
    if table.notes.get("batch") != batch_id:
        table.merge(updates, combine, batch=batch_id)
