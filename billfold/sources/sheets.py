"""Read sheets from any number of workbooks and CSV files in parallel."""

import functools
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from billfold.errors import InputError, MissingInputError
from billfold.functions import NULL_WORDS, SEQ, col
from billfold.sources import decoding, workbook
from billfold.sources.decoding import SheetSpec, read_header
from billfold.sources.file_order import number_in_file_order
from billfold.sources.listing import read_files
from billfold.sources.schemas import Table
from billfold.storage.scratch import materialize

# Pickle the decoder modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(decoding)
cloudpickle.register_pickle_by_value(workbook)


def sheet_spec(table: Table) -> SheetSpec:
    """Build the ``SheetSpec`` for reading a table from a file."""
    return SheetSpec(
        sheet=table.sheet,
        headers=tuple(field.header for field in table.fields),
        date_headers=frozenset(
            field.header for field in table.fields if field.kind.is_temporal
        ),
        null_words=frozenset(NULL_WORDS),
    )


def decode_sheets(
    files: DataFrame, specs: Mapping[str, Sequence[SheetSpec]]
) -> DataFrame:
    """Decode ``file_bytes`` into rows, using the ``specs`` for each file's ``publisher``.

    Each data row has ``part`` (the spec index), ``row_no`` and its ``cells`` as strings. Each file
    and spec also produce one trailer row with a null ``row_no``, whose ``problem`` and ``detail``
    are set if the sheet is unusable. In that case its data rows are incomplete and must be ignored.
    Each file is opened once, and no shuffle is needed.
    """
    decode = functools.partial(decoding.decode_batches, specs=dict(specs))
    return files.mapInArrow(decode, _build_decoded_schema(files, decoding.DECODED))


def decode_all_sheets(files: DataFrame) -> DataFrame:
    """Decode ``file_bytes`` into rows from every sheet, without a declared schema.

    Each ``sheet_no`` produces one row with its ``sheet_name`` and ``headers``, plus one per data
    row with its ``cells`` and a ``dated`` column marking the date cells. An unreadable file ends
    with a row that has ``problem`` and ``detail`` set.
    """
    decode = functools.partial(
        decoding.explore_batches, null_words=frozenset(NULL_WORDS)
    )
    return files.mapInArrow(decode, _build_decoded_schema(files, decoding.EXPLORED))


def cell(index: int) -> Column:
    """Return the decoded cell for the requested header at the zero-based ``index``."""
    return F.expr(f"get(cells, {index})")


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str | int = 0,
    is_date_column: Callable[[str], bool] = lambda header: False,
) -> DataFrame:
    """Read one sheet from a workbook, or a folder of workbooks, as string columns plus ``seq``.

    ``sheet`` is ignored for CSV files. Headers come from the first file in path order, and an
    existing ``seq`` column is preserved. Numbers in columns matching ``is_date_column`` are
    converted to ISO timestamps. An invalid file fails the read; use ``billfold.sources.landing`` to
    reject such files individually instead.
    """
    files = read_files(spark, path).drop("landed_at")
    first_path = files.agg(F.min("file_path")).first()[0]
    if first_path is None:
        raise MissingInputError(f"no file at {path}")
    files = files.withColumns({"publisher": F.lit(""), "file_name": col("file_path")})

    @F.arrow_udf("array<string>")
    def extract_headers(paths: pa.Array, contents: pa.Array) -> pa.Array:
        pairs = zip(paths.to_pylist(), contents.to_pylist())
        headers = [
            read_header(uri, uri if data is None else data, sheet)
            for uri, data in pairs
        ]
        return pa.array(headers, pa.list_(pa.string()))

    header = files.where(col("file_path") == first_path).select(
        extract_headers("file_path", "file_bytes")
    )
    headers = tuple(dict.fromkeys(filter(None, header.collect()[0][0])))
    spec = SheetSpec(
        sheet,
        headers,
        frozenset(filter(is_date_column, headers)),
        frozenset(NULL_WORDS),
    )

    decoded = materialize(decode_sheets(files, {"": [spec]}), "sheets")
    if error_row := decoded.where(col("problem").isNotNull()).first():
        raise InputError(
            f"{error_row.file_name}: {error_row.problem} ({error_row.detail})"
        )
    if not headers:
        raise InputError(f"{first_path} has no headers")
    rows = decoded.where(col("row_no").isNotNull())
    columns = [cell(index).alias(name) for index, name in enumerate(headers)]
    if SEQ in headers:
        return rows.select(*columns).withColumn(SEQ, col(SEQ).cast("bigint"))
    return number_in_file_order(rows, ["file_path"], "row_no").select(SEQ, *columns)


def _build_decoded_schema(files: DataFrame, decoded_fields: pa.Schema) -> StructType:
    return StructType(
        [*files.drop("file_bytes").schema, *from_arrow_schema(decoded_fields)]
    )
