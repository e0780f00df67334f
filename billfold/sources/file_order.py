"""Reconstruct source file row order, which Spark does not preserve, as the ``seq`` column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import SEQ, col
from billfold.operators.joins import join_lookup
from billfold.operators.ranking import number_rows


def number_in_file_order(
    df: DataFrame, split_cols: Sequence[str], position_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a materialized DataFrame without sorting it.

    ``split_cols`` names the columns that identify and order the files or file splits.
    Within each split, ``position_col`` must increase by exactly one per row.
    """
    split_stats = df.groupBy(*split_cols).agg(
        F.count("*").alias("size"), F.max(position_col).alias("last")
    )
    cumulative_counts = number_rows(split_stats, [], split_cols, "end", weight="size")
    offsets = cumulative_counts.select(
        *split_cols, (col("end") - col("last")).alias("_shift")
    )
    with_offsets = join_lookup(df, offsets, split_cols)
    return with_offsets.withColumn(SEQ, col(position_col) + col("_shift")).drop(
        "_shift"
    )
