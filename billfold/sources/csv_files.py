"""Read CSV files of any size, with header rows, using Spark's built-in reader."""

import functools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import from_arrow_schema

from billfold.errors import InputError
from billfold.functions import NULL_WORDS, SEQ, col
from billfold.operators.columns import create_literal_table, strip_headers
from billfold.operators.kernels import describe_runs
from billfold.sources.file_order import number_in_file_order
from billfold.storage.scratch import materialize

# Raw text of a record that does not match its header. Spark would silently drop its extra cells.
_CORRUPT_RECORD_COLUMN = "_misfit"
_QUOTED_CELL = r'(?:\A[\r\n]*+|(?<=,))"(?:[^"]++|"")*+"'
_RUNS_SCHEMA = pa.schema(
    {
        "_file": pa.string(),
        "_position": pa.int64(),
        "_overlong": pa.string(),
        "ordinal": pa.int32(),
        "row_count": pa.int64(),
        "filled_cells": pa.int64(),
        "text_length": pa.int64(),
        "first_text": pa.string(),
        "last_text": pa.string(),
    }
)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    null_words: Sequence[str] = NULL_WORDS,
    line_breaks_in_cells: bool = True,
    **options: object,
) -> DataFrame:
    """Read the CSV file or directory at ``path``, adding a ``seq`` row number in file order.

    Files must be UTF-8, escape quotes by doubling them, and share the same header. They are read
    in name order. Columns are strings unless ``schema`` or ``inferSchema=True`` is given. Empty
    cells and ``null_words`` become null. An existing ``seq`` column is preserved. Short records
    are padded with nulls; a record with more cells than the header raises ``InputError``.

    In multiline mode, each file is read by a single task. If no cells contain line breaks, set
    ``line_breaks_in_cells=False`` so large files can be split. Either way a file is parsed once.
    """
    # Positions depend on how splits are packed into tasks, so materialize to keep them stable.
    df = _materialize_and_validate(
        _scan_csv(spark, path, schema, null_words, line_breaks_in_cells, **options)
    )

    data_cols = df.drop("_overlong", "_file", "_split", "_position").columns
    if SEQ in data_cols:
        return strip_headers(
            df.select(*map(col, data_cols)).withColumn(SEQ, col(SEQ).cast("bigint"))
        )
    numbered = number_in_file_order(df, ["_file", "_split"], "_position")
    return strip_headers(numbered.select(SEQ, *map(col, data_cols)))


def describe_csv(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Profile the CSV files at ``path``: one row per column, with its ``ordinal`` and ``header``.

    Files are parsed as in ``read_csv``, with no ``null_words``. ``row_count`` counts all cells in
    a column and ``filled_cells`` the non-empty ones. String columns also report their total
    ``text_length``, and ``first_text`` and ``last_text`` in file order. Each task pre-aggregates
    the records it parses, so raw records are never materialized or shuffled.
    """
    records = _scan_csv(
        spark, path, schema, null_words=(), line_breaks_in_cells=True, **options
    )
    ordinals = range(1, len(schema) + 1)
    data_cols = [
        col(name).alias(f"_{ordinal}") for ordinal, name in zip(ordinals, schema.names)
    ]
    run_stats = records.select(
        "_file", "_position", "_overlong", *data_cols
    ).mapInArrow(
        functools.partial(describe_runs, schema=_RUNS_SCHEMA),
        from_arrow_schema(_RUNS_SCHEMA),
    )
    # Add a row per header so that columns are reported even when the files have no records.
    headers = create_literal_table(
        spark, ordinal=pa.array(ordinals, pa.int32()), header=schema.names
    )
    partial_stats = _materialize_and_validate(run_stats).unionByName(
        headers, allowMissingColumns=True
    )
    sort_key = F.when(col("filled_cells") > 0, F.struct("_file", "_position"))
    return partial_stats.groupBy("ordinal").agg(
        F.max("header").alias("header"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.zeroifnull(F.sum("filled_cells")).alias("filled_cells"),
        F.sum("text_length").alias("text_length"),
        F.min_by("first_text", sort_key).alias("first_text"),
        F.max_by("last_text", sort_key).alias("last_text"),
    )


def _scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    null_words: Sequence[str],
    line_breaks_in_cells: bool,
    **options: object,
) -> DataFrame:
    """Read records with position metadata, and raw text in ``_overlong`` if they have extra cells."""
    reader = spark.read.options(
        header=True,
        escape='"',
        enforceSchema=False,
        multiLine=line_breaks_in_cells,
        **options,
    )
    fields = (schema or reader.csv(path).schema).fields
    read_schema = StructType(
        [*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    df = reader.csv(path, read_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    data_cols = [
        (
            F.when(~col(field.name).isin(list(null_words)), col(field.name)).alias(
                field.name
            )
            if null_words and isinstance(field.dataType, StringType)
            else col(field.name)
        )
        for field in fields
    ]
    delimiter_count = F.regexp_count(
        F.regexp_replace(_CORRUPT_RECORD_COLUMN, _QUOTED_CELL, ""), F.lit(",")
    )
    return df.select(
        *data_cols,
        F.when(delimiter_count >= len(fields), col(_CORRUPT_RECORD_COLUMN)).alias(
            "_overlong"
        ),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_position"),
    )


def _materialize_and_validate(df: DataFrame) -> DataFrame:
    materialized = materialize(df, "csv")
    if (
        malformed_row := materialized.where(col("_overlong").isNotNull())
        .select("_file", "_overlong")
        .first()
    ):
        raise InputError(
            "{}: a record is longer than its header: {:.200}".format(*malformed_row)
        )
    return materialized
