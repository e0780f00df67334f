"""Sinks for output tables.

Overwrites are staged in a sibling folder and swapped in once complete, so a failed write leaves
the existing table intact. The previous version is archived in the sibling ``_replaced`` folder,
which is never read and may be cleaned up by a storage retention policy.
"""

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from billfold.functions import col
from billfold.storage.files import StagingFolder, exists, qualify_path
from billfold.storage.in_tasks import partition_folder_name, withdraw_slices
from billfold.storage.scratch import scratch_path

# RFC 4180 quoting, with Spark's whitespace trimming disabled.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "quoteAll": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def resolve_output_folder(
    spark: SparkSession, output_dir: str | os.PathLike | None
) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return (
        os.fspath(output_dir).rstrip("/")
        if output_dir
        else scratch_path(spark, "output")
    )


def read_back(df: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema and column order of ``df``."""
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*map(col, df.columns))


def publish_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, optionally partitioned, and read it back.

    Unpartitioned output preserves the input's sort order when its files are read in name order.
    """
    writer = (
        _build_partition_writer(df, partition_by, "static")
        if partition_by
        else df.write
    )
    _replace(df.sparkSession, path, writer.parquet)
    return read_back(df, path)


def publish_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with UTF-8 CSV files that include a header row."""
    _replace(df.sparkSession, path, df.write.options(**_CSV_OPTIONS).csv)


def replace_slice(df: DataFrame, path: str, column: str, value: object) -> None:
    """Overwrite the ``column = value`` partition with ``df``, leaving other partitions unchanged.

    Creates the table if it does not exist. An empty DataFrame clears the partition.
    """
    partition_path = f"{path}/{partition_folder_name(column, value)}"
    _replace(df.sparkSession, partition_path, df.drop(column).write.parquet)


def overwrite_partitions(
    df: DataFrame, path: str, column: str, covering: DataFrame | None = None
) -> DataFrame:
    """Overwrite the partitions for the ``column`` values in ``df`` and return the full table.

    Partitions present in ``covering`` but not in ``df`` are archived in a single job. Creates the
    table if it does not exist. Spark stages the new partitions and commits once all are written.
    """
    spark = df.sparkSession
    table_existed = exists(spark, path)
    _build_partition_writer(df, column, "dynamic").mode("overwrite").parquet(path)
    if table_existed and covering is not None:
        stale_partitions = covering.select(col(column)).subtract(
            df.select(col(column)).distinct()
        )
        archive_partitions = functools.partial(
            withdraw_slices, table=qualify_path(spark, path)
        )
        stale_partitions.mapInArrow(archive_partitions, stale_partitions.schema).count()
    return read_back(df, path)


def _replace(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    if exists(spark, path):
        with StagingFolder(spark, path) as staging_path:
            write(staging_path)
    else:
        write(path)


def _build_partition_writer(
    df: DataFrame, column: str, overwrite_mode: str
) -> DataFrameWriter:
    """Build a rebalanced writer so small partitions get one file and large ones span many tasks."""
    writer = df.hint("rebalance", col(column)).write.partitionBy(column)
    return writer.option("partitionOverwriteMode", overwrite_mode)
