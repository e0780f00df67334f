"""Streaming revenue aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import (
    col,
    first_present,
    money_sum,
    month_start,
    parse_day,
    text_key,
)
from billfold.operators.coercion import ColumnType, read_as
from billfold.operators.rollup import drop_zero_totals
from billfold.plans.reports.lines import attribute_lines
from billfold.publishers import BIRCH, CEDAR, DOGWOOD
from billfold.sources.lists import Lists
from billfold.sources.schemas import EXPORT_DATE
from billfold.storage.keyed_table import KeyedTable
from billfold.streaming.runner import (
    StreamJob,
    build_batch_writer,
    merge_idempotently,
    start,
    build_upsert_writer,
)


def stream_order_revenue(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain Birch's net revenue per order in the ``orders`` table.

    An order that nets to zero after credits is excluded from the result but retained in state, so
    its totals include all earlier lines if it is billed again.
    """
    order_lines = BIRCH.feed.typed(lines).filter(col("order_no").isNotNull())
    totals = order_lines.groupBy("order_no").agg(
        money_sum("net").alias("sum_of_net"),
        F.count("*").alias("count_of_matches"),
        first_present(BIRCH.advertiser),
        first_present(BIRCH.ad_date),
        F.max(EXPORT_DATE).alias("last_export"),
    )
    table = KeyedTable(lines.sparkSession, f"{output_dir}/orders", ["order_no"])
    query = start(build_upsert_writer(totals, table), output_dir, "orders", interval)
    return StreamJob([query], lambda: drop_zero_totals(table.read(), "sum_of_net"))


def stream_weekly_revenue(
    lines: DataFrame,
    output_dir: str,
    interval: str | None = None,
    late_after_days: int = 45,
) -> StreamJob:
    """Maintain Dogwood's revenue per issue week and business unit in the ``weeks`` table.

    Late lines count toward their issue week, and also toward ``late_lines`` and ``late_revenue``.
    Lines without a valid issue date are appended to ``quarantine`` unchanged.
    """
    issue_date = col(DOGWOOD.ad_date)
    is_late = F.datediff(EXPORT_DATE, issue_date) > late_after_days
    totals = (
        DOGWOOD.feed.typed(lines)
        .filter(issue_date.isNotNull())
        .groupBy(F.trunc(issue_date, "week").alias("week_start"), "business_unit")
        .agg(
            F.count("*").alias("line_count"),
            money_sum("revenue").alias("revenue"),
            F.count_if(is_late).alias("late_lines"),
            money_sum("revenue", is_late).alias("late_revenue"),
        )
    )
    table = KeyedTable(
        lines.sparkSession, f"{output_dir}/weeks", ["week_start", "business_unit"]
    )
    invalid_df = lines.filter(parse_day(DOGWOOD.ad_date).isNull())
    quarantine = invalid_df.writeStream.format("parquet").option(
        "path", f"{output_dir}/quarantine"
    )
    queries = [
        start(build_upsert_writer(totals, table), output_dir, "weeks", interval),
        start(quarantine, output_dir, "quarantine", interval),
    ]
    return StreamJob(queries, table.read)


def stream_owner_revenue(
    lines: DataFrame, lists: Lists, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Attribute Cedar's lines and maintain monthly revenue per owner in the ``owners`` table.

    Fails at startup if no strategic account is usable. Attribution runs per micro-batch, because
    detecting key skew before joining to a large reference list requires a batch DataFrame.
    """
    lists.require_usable(*CEDAR.essential_lists)
    table = KeyedTable(
        lines.sparkSession, f"{output_dir}/owners", ["owner_key", "ad_month"]
    )

    def aggregate_revenue(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys).agg(
            F.sum("line_count").alias("line_count"),
            money_sum("revenue").alias("revenue"),
            F.sum("strategic_lines").alias("strategic_lines"),
            money_sum("strategic_revenue").alias("strategic_revenue"),
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        amount = read_as(batch, CEDAR.amount, ColumnType.MONEY)
        flag = col(CEDAR.strategic_flag)
        attributed_df = attribute_lines(batch, lists).select(
            text_key(CEDAR.rep).alias("owner_key"),
            month_start(parse_day(CEDAR.ad_date)).alias("ad_month"),
            F.lit(1).alias("line_count"),
            amount.alias("revenue"),
            flag.alias("strategic_lines"),
            F.when(flag == 1, amount).alias("strategic_revenue"),
        )
        merge_idempotently(
            table, aggregate_revenue(attributed_df), aggregate_revenue, batch_id
        )

    return StreamJob(
        [start(build_batch_writer(lines, write_batch), output_dir, "owners", interval)],
        table.read,
    )
