"""Helpers to validate, find and select columns by name. None of them triggers a Spark job."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from billfold.errors import MissingColumnsError
from billfold.functions import col


def require_columns(
    df: DataFrame, names: Iterable[str], table: str = "the table"
) -> DataFrame:
    """Return ``df``, or raise an error listing every missing column."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in names if name not in existing_columns]
    if missing_columns:
        raise MissingColumnsError(table, missing_columns)
    return df


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from all column names."""
    return df.toDF(*[name.strip() for name in df.columns])


def find_column_by_alias(
    df: DataFrame, aliases: Sequence[str], table: str = "the table"
) -> str:
    """Return the first of ``aliases`` that matches a column name."""
    for alias in aliases:
        if alias in df.columns:
            return alias
    raise MissingColumnsError(table, [" or ".join(aliases)])


def find_column_containing(
    df: DataFrame, substring: str, table: str = "the table"
) -> str:
    """Return the first column name that contains ``substring`` (case-insensitive)."""
    for name in df.columns:
        if substring.casefold() in name.casefold():
            return name
    raise MissingColumnsError(table, [f"one that names {substring}"])


def apply_layout(df: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Select the columns in ``layout``, in order, skipping any that are missing from ``df``."""
    existing_columns = set(df.columns)
    return df.select(*[col(name) for name in layout if name in existing_columns])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    union_df, *remaining_dfs = dfs
    for table in remaining_dfs:
        union_df = union_df.unionByName(table)
    return union_df


def create_literal_table(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a small DataFrame from literals, such as the headings a summary must always show."""
    return spark.createDataFrame(pa.table(columns))
