"""Audits of Cedar orders whose lines have conflicting immigration flags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import SEQ, col, order_key
from billfold.operators.columns import create_literal_table
from billfold.operators.conflicts import (
    ORDER_KEY,
    find_conflicts,
    order_rulings,
    with_marks,
)
from billfold.operators.joins import join_lookup
from billfold.operators.review import first_examples
from billfold.plans.reports.lines import IMMIGRATION_FLAG
from billfold.publishers import CEDAR
from billfold.sources.inputs import Inputs
from billfold.sources.lists import Lists
from billfold.storage.scratch import materialize


def immigration_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return orders with conflicting flags and the override that resolves each, if any."""
    return _find_conflicts(Inputs(spark, input_dir))


def conflict_summary(
    spark: SparkSession, input_dir: str, example_count: int = 5
) -> DataFrame:
    """Count conflicting orders and lines ``before`` and ``after`` overrides are applied.

    ``examples`` holds the first conflicting order IDs in their raw form, separated by ``|``.
    """
    inputs = Inputs(spark, input_dir)
    stages = F.when(col("unresolved"), F.lit(["before", "after"])).otherwise(
        F.lit(["before"])
    )
    conflicts = materialize(
        _find_conflicts(inputs).withColumn("stage", F.explode(stages)), "conflicts"
    )
    counts = conflicts.groupBy("stage").agg(
        F.count("*").alias("order_count"), F.sum("line_count").alias("line_count")
    )
    raw_ids = inputs.raw(CEDAR.feed).groupBy(CEDAR.order).agg(F.min(SEQ).alias(SEQ))
    raw_ids = raw_ids.withColumn(ORDER_KEY, order_key(CEDAR.order))
    conflict_ids = join_lookup(
        raw_ids, conflicts.select(ORDER_KEY, "stage"), [ORDER_KEY], "inner"
    )
    return (
        create_literal_table(spark, stage=["before", "after"])
        .join(counts, "stage", "left")
        .join(
            first_examples(conflict_ids, ["stage"], CEDAR.order, example_count),
            "stage",
            "left",
        )
        .withColumn("examples", F.concat_ws("|", "examples"))
        .fillna(0)
    )


def _find_conflicts(inputs: Inputs) -> DataFrame:
    conflicts = find_conflicts(
        with_marks(inputs.raw(CEDAR.feed), CEDAR.order, IMMIGRATION_FLAG)
    )
    with_overrides = conflicts.join(
        order_rulings(Lists(inputs, CEDAR.name).rulings), ORDER_KEY, "left"
    )
    return with_overrides.withColumn("unresolved", col("ruling").isNull())
