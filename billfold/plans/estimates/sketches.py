"""Approximate distinct counts, quantiles and heavy hitters using Spark's mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import col, id_key, is_blank, text_key
from billfold.operators.columns import union_by_name
from billfold.operators.lists import normalised_key
from billfold.plans.reports.jobs import join_line_markets
from billfold.plans.reports.orders import rolled_up_orders
from billfold.publishers import ALDER, PUBLISHERS, Publisher
from billfold.sources.inputs import Inputs
from billfold.sources.schemas import EXPORT_DATE, LINE_FEED
from billfold.storage.publish import resolve_output_folder, publish_table

# HyperLogLog with 2^13 registers takes at most 8 KB and has a standard error near 1.2%.
_HLL_BITS = 13
# The rank error of an estimated percentile is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
# With this many counters, the error in a key's count is below 0.1% of the table's row count.
_TRACKED_KEYS = 3000
# Midpoint between the share that must be reported (1%) and the share that must not be (0.5%).
_DOMINANT_SHARE = 0.0075


def approx_active_accounts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate Alder's distinct account count per market and year, per market, and overall.

    One sketch per market and year is stored in ``summaries``. Coarser grains union those
    sketches, so an account active in several groups is counted once without rescanning the feed.
    """
    group_cols = ["market", "fiscal_year"]
    lines = join_line_markets(Inputs(spark, input_dir)).withColumn(
        "account", id_key(ALDER.account)
    )
    summaries = lines.groupBy(*group_cols).agg(
        F.count("account").alias("line_count"),
        F.hll_sketch_agg("account", _HLL_BITS).alias("sketch"),
    )
    summaries = summaries.filter(
        col("fiscal_year").isNotNull() & (col("line_count") > 0)
    )
    published = publish_table(
        summaries, f"{resolve_output_folder(spark, output_dir)}/summaries"
    )
    estimates = published.rollup(*group_cols).agg(
        F.get(F.lit(["year", "market", "all"]), F.bit_count(F.grouping_id())).alias(
            "grain"
        ),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("accounts"),
    )
    return estimates.select("grain", *group_cols, "line_count", "accounts")


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate percentiles of Birch's order values per medium. Count, min and max are exact."""
    order_value = col("sum_of_net")
    estimates = F.percentile_approx(
        order_value, list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        rolled_up_orders(Inputs(spark, input_dir))
        .groupBy(text_key("media").alias("medium"))
        .agg(
            F.count("*").alias("order_count"),
            F.min(order_value).alias("min_value"),
            F.max(order_value).alias("max_value"),
            *[estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)],
        )
    )


def approx_dominant_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find heavy hitters: orders and advertisers with about 1% or more of a feed's lines."""
    inputs = Inputs(spark, input_dir)
    top_keys = union_by_name(
        _find_most_frequent_keys(inputs, publisher) for publisher in PUBLISHERS.values()
    )
    key_counts = top_keys.select(
        "*", F.inline("leaders").alias("key_text", "line_estimate")
    )
    is_dominant = col("line_estimate") >= col("table_lines") * _DOMINANT_SHARE
    return key_counts.filter(col("key_text").isNotNull() & is_dominant).select(
        "table_name", "column_name", "key_text", "table_lines", "line_estimate"
    )


def approx_column_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of each Cedar column per export.

    A sudden change in cardinality or a newly empty column suggests the export format changed.
    """
    columns = LINE_FEED.columns
    lines = Inputs(spark, input_dir, by_export=True).raw(LINE_FEED)
    values = F.transform(
        F.array(*columns), lambda value: F.when(~is_blank(value), value)
    )
    # Aggregate one wide row per export before unpivoting, so the sketches stay in a hash aggregate.
    agg_exprs = [
        F.expr(
            f"struct(count(cells[{index}]) AS filled,"
            f" hll_sketch_agg(cells[{index}], {_HLL_BITS}) AS sketch) AS {name}"
        )
        for index, name in enumerate(columns)
    ]
    export_stats = (
        lines.select(EXPORT_DATE, values.alias("cells"))
        .groupBy(EXPORT_DATE)
        .agg(*agg_exprs)
    )
    non_blank_count = F.col("column.filled")
    estimate = F.hll_sketch_estimate("column.sketch")
    return export_stats.unpivot(EXPORT_DATE, None, "column_name", "column").select(
        EXPORT_DATE,
        "column_name",
        non_blank_count.alias("filled_cells"),
        F.least(estimate, non_blank_count).alias("distinct_estimate"),
    )


def _find_most_frequent_keys(inputs: Inputs, publisher: Publisher) -> DataFrame:
    lines = inputs.raw(publisher.feed)
    key_cols = [publisher.order, publisher.advertiser]
    keys = lines.select(
        *[normalised_key(lines, name, id_key).alias(name) for name in key_cols]
    )
    top_k = int(2 / _DOMINANT_SHARE)
    top_keys = keys.agg(
        F.lit(publisher.feed.name).alias("table_name"),
        F.count("*").alias("table_lines"),
        *[
            F.expr(f"approx_top_k({name}, {top_k}, {_TRACKED_KEYS}) AS {name}")
            for name in key_cols
        ],
    )
    return top_keys.unpivot(
        ["table_name", "table_lines"], key_cols, "column_name", "leaders"
    )
