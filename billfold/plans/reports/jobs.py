"""Alder's report: net revenue per market and job, with its rep, programme flags and date.

Lines are rolled up before attribution, so reference list lookups use each job's first non-null
values. Lists hold unqualified job numbers, so an entry matches its job number in every market.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import SEQ, col
from billfold.operators import programmes, reps
from billfold.operators.columns import apply_layout
from billfold.operators.revenue_dates import date_by_calendar
from billfold.operators.rollup import assign_markets, qualify_job_numbers, roll_up_jobs
from billfold.plans.reports.publishing import (
    feed_lines,
    publish_report,
    strategic_counters,
    welcome_back_counters,
)
from billfold.publishers import ALDER, ALDER_REP_RULES, CLOSE_DATE
from billfold.sources.inputs import Inputs
from billfold.sources.landing import load_sheets
from billfold.sources.lists import Lists
from billfold.sources.schemas import JOB_FEED, PUB_MARKETS
from billfold.storage.publish import (
    resolve_output_folder,
    publish_table,
    overwrite_partitions,
)
from billfold.storage.scratch import materialize

_ROLLED_UP_COLUMNS = (
    "job_number",
    "sum_of_revenue",
    "count_of_matches",
    *["job_number_plus" if name == "job_number" else name for name in JOB_FEED.columns],
)
_ATTRIBUTED_COLUMNS = (
    "job_number",
    "job_number_plus",
    "sum_of_revenue",
    "fiscal_year",
    "period_no",
    "child_acct_no",
    "child_acct_name",
    "first_issue_date",
    "full_name_lf",
    "section_name",
    "ad_type",
)


def join_line_markets(inputs: Inputs) -> DataFrame:
    """Join typed lines to the market list by publication, adding ``market``; one row per match."""
    return assign_markets(inputs.typed(JOB_FEED), inputs.raw(PUB_MARKETS))


def assign_job_numbers(inputs: Inputs) -> DataFrame:
    """Assign each line from ``join_line_markets`` the ``job_number`` of its report row."""
    return qualify_job_numbers(join_line_markets(inputs))


def build_job_rollup(inputs: Inputs) -> DataFrame:
    """Aggregate the feed to one row per market and job, before attribution."""
    jobs = roll_up_jobs(inputs.typed(JOB_FEED), inputs.raw(PUB_MARKETS))
    return apply_layout(jobs, _ROLLED_UP_COLUMNS)


def materialize_job_rollup(inputs: Inputs, *columns: str) -> DataFrame:
    """Materialise the job rollup's key and ``columns`` so that joins do not recompute it."""
    return materialize(build_job_rollup(inputs).select("job_number", *columns), "jobs")


def flag_strategic_jobs(jobs: DataFrame, lists: Lists) -> DataFrame:
    """Flag active strategic accounts' jobs except legal ads, then all listed strategic orders."""
    flag_col = ALDER.strategic_flag
    flagged_by_account = programmes.flag_strategic(
        jobs, lists.strategic_accounts, ALDER.match_keys, ALDER.ad_date, flag_col
    )
    legal_flags_cleared = programmes.clear_flag_if_contains(
        flagged_by_account, flag_col, "ad_type", "legal"
    )
    return programmes.flag_listed_orders(
        _with_job_no(legal_flags_cleared), lists.strategic_orders, "job_no", flag_col
    )


def flag_returning_jobs(jobs: DataFrame, lists: Lists) -> DataFrame:
    """Flag jobs that first ran within their listed welcome-back term."""
    return programmes.flag_welcome_back(
        _with_job_no(jobs),
        lists.welcome_back,
        "job_no",
        ALDER.ad_date,
        ALDER.welcome_back_flag,
    )


def _with_job_no(jobs: DataFrame) -> DataFrame:
    """Add ``job_no``, the join key for order lists: the unqualified job number, or null if none."""
    return jobs.withColumn("job_no", col("job_number_plus").try_cast("bigint"))


def attribute_jobs(
    jobs: DataFrame, lists: Lists, as_of: datetime.date, within: Sequence[str] = ()
) -> DataFrame:
    """Apply all of Alder's reference lists to rolled-up jobs, keeping each rule's audit columns."""
    roster = lists.roster
    job_agents = lists.job_agents
    # Avoid recomputing the rollup on each pass for large lists, rep rules and the sorted write.
    return (
        materialize(jobs, "jobs")
        .transform(reps.attribute_reps, roster, job_agents, ALDER_REP_RULES, within)
        .transform(flag_strategic_jobs, lists)
        .transform(flag_returning_jobs, lists)
        .transform(date_by_calendar, lists.calendar, "period_no", as_of)
    )


def build_attributed_jobs(
    inputs: Inputs, as_of: datetime.date = CLOSE_DATE
) -> DataFrame:
    """Build the report rows for analysis, omitting purely descriptive columns."""
    jobs = apply_layout(build_job_rollup(inputs), _ATTRIBUTED_COLUMNS)
    return attribute_jobs(jobs, Lists(inputs, ALDER.name), as_of)


def job_match_metrics() -> dict[str, Column]:
    """Return aggregate expressions that count reference list matches over attributed jobs."""
    ad_date = col(ALDER.ad_date)
    return {
        "jobs": F.count("*"),
        "placeholder_jobs": F.count_if("was_placeholder"),
        "placeholder_hits": F.count("listed_agent"),
        **strategic_counters(ad_date),
        **welcome_back_counters(ad_date),
        "periods_matched": F.count("revenue_date"),
    }


def job_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = CLOSE_DATE,
    from_files: bool = False,
) -> DataFrame:
    """Publish Alder's report: one fully attributed row per market and job.

    Reads the feed table, or the landed workbooks if ``from_files`` is set. Fails before writing
    if a column is missing, or if the strategic accounts, the welcome-back list or the calendar
    has no usable row.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    lists = Lists(inputs, ALDER.name)
    list_sizes = lists.require_usable(*ALDER.essential_lists)
    markets = inputs.raw(PUB_MARKETS)
    lines = JOB_FEED.typed(feed_lines(inputs, ALDER, folder, from_files))
    jobs = attribute_jobs(roll_up_jobs(lines, markets), lists, as_of)
    metrics = job_match_metrics() | {
        "msp_jobs": F.count_if(col(ALDER_REP_RULES.label) == reps.MSP),
        "strategic_forced": F.count_if("forced"),
    }
    return publish_report(jobs, ALDER, folder, metrics, list_sizes)


def job_report_per_workbook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = CLOSE_DATE,
) -> DataFrame:
    """Publish a report for each landed Alder workbook, from its own lines and market list.

    All workbooks are processed in one plan, with ``file_id`` as part of every key. Each overwrites
    its own partition of ``reports``; partitions of workbooks outside this run are left unchanged.
    A replaced workbook keeps its id, and its report is removed if the new version is rejected.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    lists = Lists(inputs, ALDER.name)
    lists.require_usable(*ALDER.essential_lists)
    files = inputs.landed_files(ALDER.name, by_content=False)
    feed, markets = load_sheets(files, ALDER.name, [JOB_FEED, PUB_MARKETS])

    lines = JOB_FEED.typed(feed.lines.withColumnRenamed("row_no", SEQ))
    lines = lines.select("file_id", SEQ, *JOB_FEED.columns)
    jobs = roll_up_jobs(lines, markets.lines, within=["file_id"])
    jobs = attribute_jobs(jobs, lists, as_of, within=["file_id"])

    market_rejections = markets.rejected.join(feed.accepted, "file_id", "left_semi")
    publish_table(feed.rejected.unionByName(market_rejections), f"{folder}/quarantine")
    reports = apply_layout(jobs, ["file_id", *ALDER.layout])
    return overwrite_partitions(
        reports, f"{folder}/reports", "file_id", covering=feed.verdicts
    )


def revenue_by_market_job(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate Alder's lines to net revenue per market and job, dropping jobs that net to zero.

    Lines are dropped if their publication is missing from the market list, and double-counted if
    it is listed twice. ``revenue_bridge`` quantifies the impact.
    """
    return build_job_rollup(Inputs(spark, input_dir))


def job_rep_attribution(
    spark: SparkSession, input_dir: str, rules: reps.RepRules = ALDER_REP_RULES
) -> DataFrame:
    """Attribute each job to a rep and label MSP sales by roster, agent list and desk section."""
    inputs = Inputs(spark, input_dir)
    lists = Lists(inputs, rules.publisher)
    jobs = materialize_job_rollup(inputs, rules.job, rules.rep, rules.section)
    attributed_jobs = reps.attribute_reps(jobs, lists.roster, lists.job_agents, rules)
    return attributed_jobs.select("job_number", rules.job, rules.rep, rules.label)


def job_strategic_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag strategic jobs, showing the account match from before the legal-ad exclusion."""
    inputs = Inputs(spark, input_dir)
    lists = Lists(inputs, ALDER.name)
    lists.require_usable("strategic_accounts")
    required_columns = (
        "job_number_plus",
        ALDER.account,
        ALDER.advertiser,
        ALDER.ad_date,
        "ad_type",
    )
    jobs = flag_strategic_jobs(materialize_job_rollup(inputs, *required_columns), lists)
    return jobs.select(
        "job_number", "matched_by", "strategic_end", ALDER.strategic_flag
    )


def job_welcome_back(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag jobs that first ran before the end of their listed welcome-back term."""
    inputs = Inputs(spark, input_dir)
    lists = Lists(inputs, ALDER.name)
    lists.require_usable("welcome_back")
    jobs = flag_returning_jobs(
        materialize_job_rollup(inputs, "job_number_plus", ALDER.ad_date), lists
    )
    return jobs.select(
        "job_number", ALDER.ad_date, "welcome_back_end", ALDER.welcome_back_flag
    )


def job_revenue_dates(
    spark: SparkSession, input_dir: str, as_of: datetime.date = CLOSE_DATE
) -> DataFrame:
    """Look up each job's revenue date by Alder fiscal period, shifted to the year of ``as_of``."""
    inputs = Inputs(spark, input_dir)
    lists = Lists(inputs, ALDER.name)
    lists.require_usable("calendar")
    jobs = date_by_calendar(
        build_job_rollup(inputs), lists.calendar, "period_no", as_of
    )
    return jobs.select("job_number", "period_no", "revenue_date")


def section_override_reassign(
    spark: SparkSession, input_dir: str, rules: reps.RepRules = ALDER_REP_RULES
) -> DataFrame:
    """Apply an alternative attribution: desk-section jobs to the house, listed jobs to agents.

    ``decided_by`` names the rule that took precedence.
    """
    inputs = Inputs(spark, input_dir)
    lists = Lists(inputs, rules.publisher)
    decided_by = (
        F.when(col("listed_agent").isNotNull(), "listed")
        .when(col(rules.section).contains(rules.desk_section), "section")
        .otherwise("roster")
    )
    return (
        materialize_job_rollup(inputs, rules.job, rules.rep, rules.section)
        .transform(reps.tag_roster, lists.roster, rules)
        .transform(reps.override_section, rules)
        .transform(reps.reassign_listed, lists.job_agents, rules)
        .select("job_number", rules.rep, rules.label, decided_by.alias("decided_by"))
    )
