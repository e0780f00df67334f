"""Top-N selection, deduplication and row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import SEQ, ColumnOrName, col, to_column
from billfold.storage.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit in each task before the shuffle, so very large groups are safe.
    """
    window = Window.partitionBy(*map(col, keys)).orderBy(*map(to_column, order_by))
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        col(rank_column) <= limit
    )


def keep_first(df: DataFrame, keys: Sequence[str], order_by: str = SEQ) -> DataFrame:
    """Deduplicate by key, keeping the earliest row intact, including any nulls."""
    return top_per_group(df, keys, [order_by], 1, "_place").drop("_place")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: str = SEQ) -> DataFrame:
    """Deduplicate by key, keeping the latest row intact, including any nulls."""
    return top_per_group(df, keys, [col(order_by).desc()], 1, "_place").drop("_place")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    rank_column: str,
    weight: str | None = None,
) -> DataFrame:
    """Number all rows of each group from 1, without sorting a whole group in one task.

    The table is range-partitioned by its sort order. Rows are numbered within their partition,
    then offset by their group's row count in earlier partitions. With a ``weight`` column, the
    number is the cumulative weight up to and including the row.
    """
    weight_sum = F.sum(col(weight) if weight else F.lit(1))
    key_columns = list(map(col, keys))
    sort_columns = list(map(to_column, order_by))
    partitioned_df = df.repartitionByRange(*key_columns, *sort_columns)
    group_key = F.struct(*key_columns) if keys else F.lit(0)
    group_partition = F.struct(
        group_key.alias("group"), F.spark_partition_id().alias("range")
    )
    # Range boundaries are sampled, so materialise the rows to keep them stable.
    materialised_df = materialize(
        partitioned_df.withColumn("_part", group_partition), "ranges"
    )

    preceding_window = (
        Window.partitionBy("_part.group")
        .orderBy("_part.range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group spans each boundary, so there are fewer offsets than partitions.
    offsets = (
        materialised_df.groupBy("_part")
        .agg(weight_sum.alias("places"))
        .select("_part", F.sum("places").over(preceding_window).alias("_offset"))
        .filter(col("_offset") > 0)
    )
    cumulative_window = (
        Window.partitionBy("_part")
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialised_df.withColumn(rank_column, weight_sum.over(cumulative_window))
        .join(F.broadcast(offsets), "_part", "left")
        .withColumn(rank_column, col(rank_column) + F.zeroifnull("_offset"))
        .drop("_part", "_offset")
    )
