"""Audits of the raw feeds: column types, duplicate lines and credit matching."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billfold.functions import MONEY_TOTAL, SEQ, col
from billfold.operators.coercion import ColumnType, read_as
from billfold.operators.columns import union_by_name
from billfold.operators.joins import join_lookup
from billfold.operators.profiling import profile_tables, find_type_violations
from billfold.operators.ranking import number_rows
from billfold.operators.review import fingerprint
from billfold.publishers import PUBLISHERS, Publisher
from billfold.sources.inputs import Inputs
from billfold.sources.schemas import EXPORT_DATE, LINE_FEED, ORDER_FEED
from billfold.storage.scratch import materialize


def profile_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every column of the four feeds and infer its type, as for a new export."""
    inputs = Inputs(spark, input_dir)
    feeds = [publisher.feed for publisher in PUBLISHERS.values()]
    return profile_tables(
        {feed.name: inputs.raw(feed).drop(SEQ, EXPORT_DATE) for feed in feeds}
    )


def declared_type_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate each Cedar export's numeric columns and flag exports a strict load would reject."""
    lines = Inputs(spark, input_dir, by_export=True).raw(LINE_FEED)
    violations = find_type_violations(lines, LINE_FEED.numeric_kinds, [EXPORT_DATE])
    export_invalid_count = F.sum("junk_cells").over(Window.partitionBy(EXPORT_DATE))
    return violations.withColumn("export_rejected", export_invalid_count > 0)


def repeated_billing_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of duplicate lines in each feed and the excess revenue the duplicates add.

    An ``export_count`` above 1 suggests that a line was re-exported rather than billed again.
    """
    inputs = Inputs(spark, input_dir, by_export=True)
    lines = union_by_name(
        _fingerprint_feed(inputs, publisher) for publisher in PUBLISHERS.values()
    )
    line_groups = lines.groupBy("table_name", "fingerprint", "amount").agg(
        F.min(SEQ).alias("first_seq"),
        F.max(SEQ).alias("last_seq"),
        F.count("*").alias("copies"),
        F.count_distinct(EXPORT_DATE).alias("export_count"),
    )
    excess_revenue = (col("amount") * (col("copies") - 1)).cast(MONEY_TOTAL)
    duplicates = line_groups.filter(col("copies") > 1).withColumn(
        "excess_revenue", excess_revenue
    )
    return duplicates.drop("fingerprint", "amount")


def credit_matching(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each Birch credit to one charge with the same order and absolute amount.

    The nth credit matches the nth charge, in file order, so no charge is used twice. Unmatched
    credits have a null ``charge_seq``.
    """
    lines = (
        Inputs(spark, input_dir, by_export=True)
        .typed(ORDER_FEED)
        .filter(col("net") != 0)
    )
    lines = materialize(
        lines.select(SEQ, EXPORT_DATE, "order_no", col("net").alias("amount"))
    )
    credits = lines.filter(col("amount") < 0)
    # Few charges are ever credited, so filter to candidate matches before assigning row numbers.
    credit_keys = credits.select(
        "order_no", (-col("amount")).alias("amount")
    ).distinct()
    charges = join_lookup(lines, credit_keys, ["order_no", "amount"], "left_semi")
    ranked = number_rows(
        credits.unionByName(charges), ["order_no", "amount"], [SEQ], "turn"
    )

    ranked_charges = ranked.filter(col("amount") > 0).select(
        "order_no",
        (-col("amount")).alias("amount"),
        "turn",
        col(SEQ).alias("charge_seq"),
        col(EXPORT_DATE).alias("charged_on"),
    )
    pairs = ranked.filter(col("amount") < 0).join(
        ranked_charges, ["order_no", "amount", "turn"], "left"
    )
    days_between = F.datediff(EXPORT_DATE, "charged_on").alias("days_between")
    return pairs.select(SEQ, "order_no", "amount", "charge_seq", days_between)


def _fingerprint_feed(inputs: Inputs, publisher: Publisher) -> DataFrame:
    lines = inputs.raw(publisher.feed)
    return lines.select(
        F.lit(publisher.feed.name).alias("table_name"),
        fingerprint(lines, publisher.feed.columns).alias("fingerprint"),
        F.zeroifnull(read_as(lines, publisher.amount, ColumnType.MONEY)).alias(
            "amount"
        ),
        SEQ,
        EXPORT_DATE,
    )
