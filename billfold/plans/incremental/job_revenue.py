"""Incremental upserts and restatements of Alder's job revenue rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import MONEY_TOTAL, col, first_sighting, money_sum
from billfold.operators.rollup import (
    assign_markets,
    drop_zero_totals,
    qualify_job_numbers,
)
from billfold.plans.incremental.exports import pending_batches
from billfold.plans.reports.jobs import assign_job_numbers
from billfold.sources.inputs import Inputs
from billfold.sources.schemas import EXPORT_DATE, JOB_FEED, PUB_MARKETS
from billfold.storage.keyed_table import KeyedTable
from billfold.storage.publish import resolve_output_folder

_FIRST_VALUE_COLUMNS = (
    "job_number_plus",
    "child_acct_no",
    "first_issue_date",
    "full_name_lf",
)


def upsert_job_revenue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert Alder's new exports into the ``jobs`` table and return the current rollup.

    Already merged exports are skipped. A backlog is committed in ``batches`` steps, so a failure
    loses at most one batch. The table retains jobs that net to zero, since they may be billed
    again, and stores each first value with its ``seq``, since lines may arrive out of order.
    """
    inputs = Inputs(spark, input_dir, by_export=True)
    table = KeyedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/jobs", ["job_number"]
    )
    for batch in pending_batches(inputs.typed(JOB_FEED), table, batches):
        lines = qualify_job_numbers(
            assign_markets(batch.lines, inputs.raw(PUB_MARKETS))
        )
        table.merge(
            _aggregate_by_job(lines), _merge_job_summaries, exports=batch.applied
        )
    jobs = table.read().withColumns(
        {name: col(name)["value"] for name in _FIRST_VALUE_COLUMNS}
    )
    return drop_zero_totals(jobs, "sum_of_revenue")


def job_revenue_restatements(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the jobs in the report that were added, changed or removed by the latest export.

    The before and after totals are computed in a single aggregation.
    """
    inputs = Inputs(spark, input_dir, by_export=True)
    latest_export_date = inputs.raw(JOB_FEED).agg(F.max(EXPORT_DATE)).first()[0]
    is_prior_export = col(EXPORT_DATE) < F.lit(latest_export_date)
    totals = assign_job_numbers(inputs).groupBy("job_number")
    totals = totals.agg(
        F.nullifzero(money_sum("revenue", is_prior_export)).alias("old_revenue"),
        F.nullifzero(money_sum("revenue")).alias("new_revenue"),
        F.count_if(is_prior_export).alias("old_count"),
        F.count("*").alias("new_count"),
    )
    was_reported = col("old_revenue").isNotNull()
    is_reported = col("new_revenue").isNotNull()
    change_kind = (
        F.when(~was_reported, "added")
        .when(~is_reported, "removed")
        .otherwise("changed")
    )
    difference = F.zeroifnull("new_revenue") - F.zeroifnull("old_revenue")
    changed_jobs = totals.filter(
        (col("new_count") > col("old_count")) & (was_reported | is_reported)
    )
    return changed_jobs.select(
        "job_number",
        change_kind.alias("change_kind"),
        "old_revenue",
        "new_revenue",
        F.when(was_reported, col("old_count")).alias("old_count"),
        F.when(is_reported, col("new_count")).alias("new_count"),
        difference.cast(MONEY_TOTAL).alias("difference"),
    )


def _aggregate_by_job(lines: DataFrame) -> DataFrame:
    return lines.groupBy("job_number").agg(
        money_sum("revenue").alias("sum_of_revenue"),
        F.count("*").alias("count_of_matches"),
        *map(first_sighting, _FIRST_VALUE_COLUMNS),
        F.max(EXPORT_DATE).alias("last_export"),
    )


def _merge_job_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("job_number").agg(
        money_sum("sum_of_revenue").alias("sum_of_revenue"),
        F.sum("count_of_matches").alias("count_of_matches"),
        *[F.min(name).alias(name) for name in _FIRST_VALUE_COLUMNS],
        F.max("last_export").alias("last_export"),
    )
