"""Streaming alerts for Cedar orders with conflicting immigration flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import SEQ, col
from billfold.operators.conflicts import (
    ORDER_KEY,
    count_marks,
    with_marks,
    without_ruling,
)
from billfold.operators.ranking import top_per_group
from billfold.plans.reports.lines import IMMIGRATION_FLAG
from billfold.publishers import CEDAR
from billfold.sources.lists import Lists
from billfold.sources.schemas import EXPORT_DATE
from billfold.storage.keyed_table import KeyedTable
from billfold.streaming.runner import StreamJob, build_batch_writer, start


def stream_conflict_watch(
    lines: DataFrame, lists: Lists, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain one row in the ``alerts`` table for each conflicting order without a ruling.

    Streaming state holds the line count and first line per order and flag value, so conflicts are
    detected however far apart the lines arrive. The state is mirrored in the ``marks`` table, from
    which each micro-batch recomputes alerts for the affected orders.
    """
    spark, rulings = lines.sparkSession, lists.rulings
    marks = KeyedTable(spark, f"{output_dir}/marks", [ORDER_KEY, "mark"])
    alerts = KeyedTable(spark, f"{output_dir}/alerts", [ORDER_KEY])
    flags_df = with_marks(lines, CEDAR.order, IMMIGRATION_FLAG)
    flag_counts = count_marks(
        flags_df, F.min_by(EXPORT_DATE, SEQ).alias("first_export")
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        affected_df = marks.matching(marks.upsert(updates, batch=batch_id), [ORDER_KEY])
        alerts.upsert(
            without_ruling(_find_flag_conflicts(affected_df), rulings), batch=batch_id
        )

    query = start(
        build_batch_writer(flag_counts, write_batch), output_dir, "alerts", interval
    )
    return StreamJob([query], alerts.read)


def _find_flag_conflicts(flag_counts: DataFrame) -> DataFrame:
    """Return each conflicting order's first flag value and the first occurrence of its second."""
    flags_df = flag_counts.filter(col("mark").isNotNull())
    first_two = top_per_group(flags_df, [ORDER_KEY], ["first_seq"], 2, "place").groupBy(
        ORDER_KEY
    )
    conflicts = first_two.agg(
        F.min_by("mark", "place").alias("first_mark"),
        F.max("first_seq").alias("conflict_seq"),
        F.max_by("mark", "place").alias("conflict_mark"),
        F.max_by("first_export", "place").alias("conflict_export"),
    ).filter(col("first_mark") != col("conflict_mark"))
    line_counts = flag_counts.groupBy(ORDER_KEY).agg(
        F.sum("line_count").alias("line_count")
    )
    return conflicts.join(line_counts, ORDER_KEY)
