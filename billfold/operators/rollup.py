"""Aggregate billing lines to one row per job or order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import (
    SEQ,
    col,
    first_present,
    job_digits,
    lower_key,
    market_job_key,
    market_name,
    money_sum,
)
from billfold.operators.columns import require_columns
from billfold.operators.joins import KEY, join_lookup

LINE_COUNT = "count_of_matches"


def roll_up(
    lines: DataFrame,
    keys: Sequence[str],
    amount_column: str,
    total_column: str,
    count: str = LINE_COUNT,
    order_by: str = SEQ,
) -> DataFrame:
    """Aggregate by non-null key, summing into ``total_column`` and counting lines in ``count``.

    Every other column, including ``amount_column``, takes its first non-null value. Columns are
    aggregated independently, so an output row may combine values from several lines.
    """
    require_columns(lines, [*keys, amount_column, order_by], "the billing lines")
    value_columns = [name for name in lines.columns if name not in (*keys, order_by)]
    for key in keys:
        lines = lines.filter(col(key).isNotNull())
    return lines.groupBy(*map(col, keys)).agg(
        money_sum(amount_column).alias(total_column),
        F.count("*").alias(count),
        *[first_present(name, order_by) for name in value_columns],
    )


def drop_zero_totals(df: DataFrame, total_column: str) -> DataFrame:
    """Drop groups that net to exactly zero. Negative totals are kept."""
    return df.filter(col(total_column) != 0)


def assign_markets(
    lines: DataFrame, markets: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Inner-join lines to the market list on publication, adding ``market``.

    Lines are dropped if their publication is unlisted and duplicated if it is listed more than
    once. The columns in ``within`` are used as additional join keys.
    """
    require_columns(lines, [*within, "pub"], "the billing lines")
    require_columns(markets, [*within, "pub", "market"], "the market list")
    market_lookup = markets.select(
        *within, lower_key("pub").alias(KEY), market_name("market").alias("market")
    )
    keyed_lines = lines.withColumn(KEY, lower_key("pub"))
    return join_lookup(keyed_lines, market_lookup, [*within, KEY], "inner").drop(KEY)


def qualify_job_numbers(lines: DataFrame) -> DataFrame:
    """Prefix ``job_number`` with the market; ``job_number_plus`` holds the unprefixed number."""
    digits = job_digits("job_number")
    return lines.withColumns(
        {"job_number": market_job_key("market", digits), "job_number_plus": digits}
    )


def roll_up_jobs(
    lines: DataFrame,
    markets: DataFrame,
    within: Sequence[str] = (),
    count: str = LINE_COUNT,
    keep_zero: bool = False,
) -> DataFrame:
    """Aggregate typed job lines to net revenue per market, job and run (the ``within`` columns)."""
    market_lines = qualify_job_numbers(assign_markets(lines, markets, within)).drop(
        "market"
    )
    jobs = roll_up(
        market_lines, [*within, "job_number"], "revenue", "sum_of_revenue", count
    )
    return jobs if keep_zero else drop_zero_totals(jobs, "sum_of_revenue")


def roll_up_orders(lines: DataFrame) -> DataFrame:
    """Aggregate typed order lines to net revenue per order, dropping orders that net to zero."""
    orders = drop_zero_totals(
        roll_up(lines, ["order_no"], "net", "sum_of_net"), "sum_of_net"
    )
    return orders.withColumn("order_no_plus", col("order_no")).drop("net")
