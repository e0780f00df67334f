"""Proposed values for columns that are reserved in the report layouts but omitted from reports.

No reference list defines these columns, so they are derived from billing history using the rules
documented here. They are kept separate from the published reports and can be joined to them by key.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import (
    as_flag,
    col,
    mentions,
    order_key,
    strip,
    stripped_or_null,
    text_key,
)
from billfold.operators import programmes, reps
from billfold.operators.columns import apply_layout
from billfold.operators.joins import KEY, join_lookup, join_lookup_by_key
from billfold.operators.lists import normalised_key, last_entry_value, build_lookup
from billfold.operators.purchases import absence_band, previous_purchases
from billfold.operators.revenue_dates import date_by_calendar
from billfold.plans.reports.jobs import materialize_job_rollup
from billfold.plans.reports.orders import rolled_up_orders
from billfold.publishers import (
    ALDER,
    ALDER_REP_RULES,
    BIRCH,
    BIRCH_REP_RULES,
    CLOSE_DATE,
    DOGWOOD,
    Publisher,
)
from billfold.sources.inputs import Inputs
from billfold.sources.lists import Lists
from billfold.sources.schemas import ORDER_TAKERS
from billfold.storage.scratch import materialize


def commission_and_renewal_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the commission, renewal and 7+ month welcome-back columns for Alder and Birch.

    Returns one row per ``publisher`` and report ``row_key``. ``commission_rep`` is the rep on an
    MSP sale. The other columns compare a sale (a row with positive revenue) with ``previous_date``,
    the advertiser's previous purchase date with the same publisher:

    * ``prior_bill`` is the amount billed on that date;
    * ``renewal`` is 1 if the gap is less than three calendar months;
    * ``wb_7_12`` and ``wb_12_plus`` are 1 for gaps of 7 to 12 months and over 12, respectively.
    """
    inputs = Inputs(spark, input_dir)
    alder_lists = Lists(inputs, ALDER.name)
    birch_lists = Lists(inputs, BIRCH.name)
    jobs = materialize_job_rollup(
        inputs, *_sale_columns(ALDER)[1:], ALDER_REP_RULES.job, ALDER_REP_RULES.section
    )
    jobs = reps.attribute_reps(
        jobs, alder_lists.roster, alder_lists.job_agents, ALDER_REP_RULES
    )
    orders = reps.tag_roster(
        rolled_up_orders(inputs), birch_lists.roster, BIRCH_REP_RULES
    )
    sales = materialize(
        _select_sales(jobs, ALDER).unionByName(_select_sales(orders, BIRCH)), "sales"
    )

    advertiser_keys = ["publisher", "advertiser"]
    history = previous_purchases(sales, advertiser_keys, "sold_on", "revenue")
    band = absence_band("months_away")
    return join_lookup(sales, history, [*advertiser_keys, "sold_on"]).select(
        "publisher",
        "row_key",
        "commission_rep",
        "previous_date",
        "prior_bill",
        as_flag(col("months_away").isNotNull() & band.isNull()).alias("renewal"),
        as_flag(band == "7-12").alias("wb_7_12"),
        as_flag(band == "12+").alias("wb_12_plus"),
    )


def invoice_order_taker_attribution(
    spark: SparkSession, input_dir: str, as_of: datetime.date = CLOSE_DATE
) -> DataFrame:
    """Return Dogwood's report with order takers, strategic flag and revenue date populated.

    Obituary and legal notice orders are taken by a desk rather than sold by a rep.
    ``obit_order_taker`` and ``legal_order_taker`` hold the last order taker listed for the order
    in that desk's list, if the lists exist. Unlisted lines fall back to the feed's order taker when
    their ad vertical (or classification, if the vertical is blank) matches the desk.
    ``employee_name`` is the order taker, falling back to the sales rep. The strategic flag and
    revenue date follow the same rules as Alder's.
    """
    inputs = Inputs(spark, input_dir)
    lists = Lists(inputs, DOGWOOD.name)
    lines = programmes.flag_strategic(
        inputs.typed(DOGWOOD.feed),
        lists.strategic_accounts,
        DOGWOOD.match_keys,
        DOGWOOD.ad_date,
        "strategic_flag",
    )
    lines = date_by_calendar(lines, lists.calendar, "fiscal_period_no", as_of)

    ad_category = F.coalesce(stripped_or_null("ad_vertical"), "classification")
    for list_name, keyword in {"obituary": "obit", "legal": "legal"}.items():
        order_taker = F.when(
            mentions(ad_category, keyword), stripped_or_null("order_taker")
        )
        if inputs.has(ORDER_TAKERS):
            lookup = _get_listed_order_takers(inputs.raw(ORDER_TAKERS), list_name)
            lines = join_lookup_by_key(
                lines, normalised_key(lines, DOGWOOD.order, order_key), lookup
            )
            order_taker = F.coalesce("listed_taker", order_taker)
        lines = lines.withColumn(f"{keyword}_order_taker", order_taker).drop(
            "listed_taker"
        )
    employee = F.coalesce(
        "obit_order_taker", "legal_order_taker", stripped_or_null(DOGWOOD.rep)
    )
    return apply_layout(
        lines.withColumn("employee_name", employee), list(DOGWOOD.layout)
    )


def _get_listed_order_takers(entries: DataFrame, list_name: str) -> DataFrame:
    order_taker = stripped_or_null("order_taker")
    valid_entries = entries.filter(
        (col("list_name") == list_name) & order_taker.isNotNull()
    )
    lookup = build_lookup(
        valid_entries,
        "order_number",
        order_key,
        listed_taker=last_entry_value(order_taker),
    )
    return lookup.filter(col(KEY) != "")


def _sale_columns(publisher: Publisher) -> list[str]:
    key_col = publisher.report_key
    amount_col = publisher.report_amount
    return [key_col, amount_col, publisher.advertiser, publisher.ad_date, publisher.rep]


def _select_sales(df: DataFrame, publisher: Publisher) -> DataFrame:
    key_col, amount_col, advertiser_col, date_col, rep_col = _sale_columns(publisher)
    return df.select(
        F.lit(publisher.name).alias("publisher"),
        col(key_col).cast("string").alias("row_key"),
        F.when(col(ALDER_REP_RULES.label) == reps.MSP, strip(rep_col)).alias(
            "commission_rep"
        ),
        text_key(advertiser_col).alias("advertiser"),
        F.when(col(amount_col) > 0, col(date_col)).alias("sold_on"),
        col(amount_col).alias("revenue"),
    )
