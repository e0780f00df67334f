"""Validate and load the export files that publishers deliver.

Landed files are represented as a DataFrame with ``file_id``, ``publisher``, ``file_name``,
``landed_at`` and ``file_bytes``. Files read from a folder also have ``file_path`` and ``digest``,
and large ones have null ``file_bytes``. An invalid file never fails a job: it is reported in the
validation results and contributes no rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import SEQ, col
from billfold.operators.coercion import ColumnType
from billfold.operators.joins import join_lookup
from billfold.operators.ranking import number_rows, top_per_group
from billfold.operators.sizing import MaterialisedLookup
from billfold.publishers import PUBLISHERS, Publisher
from billfold.sources.decoding import MISSING_COLUMNS
from billfold.sources.listing import empty_files, read_files, watch_files
from billfold.sources.schemas import Table
from billfold.sources.sheets import decode_sheets, sheet_spec
from billfold.storage.files import exists, qualify_path
from billfold.storage.scratch import materialize

ACCEPTED = "accepted"
BAD_VALUE = "bad_value"

LANDED_FILES_SCHEMA = "file_id bigint, publisher string, file_name string, landed_at timestamp_ntz, file_bytes binary"
_WATCHED_FOLDER_KEY = "watched_folder"
_ROW_COLUMNS = ("part", "row_no", "cells", "problem", "detail", "bad_cell")


class LoadResult(NamedTuple):
    """The validation results and data rows from a file load.

    Attributes:
        verdicts: One validation result per file, as returned by ``validate_files``.
        lines: Data rows from the accepted files, with the file metadata, ``row_no`` and the
            table's columns as strings.
    """

    verdicts: DataFrame
    lines: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.verdicts.filter(col("status") == ACCEPTED)

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.filter(col("status") != ACCEPTED)

    def as_feed(self) -> DataFrame:
        """Return the lines with a ``seq`` row number across all files, in arrival order."""
        order_by = ["landed_at", "file_name", "file_id"]
        row_counts = self.accepted.select(*order_by, "data_rows")
        files = number_rows(row_counts, [], order_by, "end", weight="data_rows")
        offsets = files.select(
            "file_id", (col("end") - col("data_rows")).alias("_start")
        )
        lines = join_lookup(self.lines, offsets, ["file_id"])
        return lines.withColumn(SEQ, col("_start") + col("row_no")).drop("_start")


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    publisher: str | None = None,
    by_content: bool = True,
) -> DataFrame:
    """Read a landing folder recursively, using each file's top-level subfolder as its publisher.

    ``file_id`` is a hash of the relative path and the content, so a reused name with new content
    is a new delivery. If ``by_content`` is false, only the path is hashed. Passing ``publisher``
    avoids listing the other publishers' folders.
    """
    publisher_dir = f"{folder}/{publisher}"
    scan_path = publisher_dir if publisher and exists(spark, publisher_dir) else folder
    return _to_landed_files(read_files(spark, scan_path), folder, by_content)


def watch_landing_folder(
    spark: SparkSession, folder: str, **options: object
) -> DataFrame:
    """Stream new files in the same format as ``read_landing_folder``.

    Empty files are skipped; see ``find_unstreamed_files``.
    """
    files = _to_landed_files(watch_files(spark, folder, **options), folder)
    return files.withMetadata("file_id", {_WATCHED_FOLDER_KEY: folder})


def find_unstreamed_files(stream: DataFrame, spark: SparkSession) -> DataFrame | None:
    """Return any empty files in the stream's source folder, which Spark's file source skips."""
    folder = stream.schema["file_id"].metadata.get(_WATCHED_FOLDER_KEY)
    zero_byte_files = empty_files(spark, folder) if folder else None
    return (
        None if zero_byte_files is None else _to_landed_files(zero_byte_files, folder)
    )


def _to_landed_files(
    files: DataFrame, folder: str, by_content: bool = True
) -> DataFrame:
    root = qualify_path(files.sparkSession, folder).rstrip("/")
    relative_path = F.substr("file_path", F.lit(len(root) + 2))
    file_hash = (
        F.xxhash64(relative_path, "digest") if by_content else F.xxhash64(relative_path)
    )
    return files.select(
        F.shiftrightunsigned(file_hash, 1).alias("file_id"),
        F.regexp_extract(relative_path, "^([^/]*)/", 1).alias("publisher"),
        F.substring_index("file_path", "/", -1).alias("file_name"),
        "landed_at",
        "file_bytes",
        "file_path",
        "digest",
    )


def with_digest(files: DataFrame) -> DataFrame:
    """Add ``digest`` if missing: the SHA-256 used to detect resent files regardless of name."""
    if "digest" in files.columns:
        return files
    return files.withColumn("digest", F.sha2("file_bytes", 256))


def deliveries(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes``, which is too expensive to shuffle, with ``digest``."""
    return with_digest(files).drop("file_bytes")


def deduplicate_deliveries(df: DataFrame) -> DataFrame:
    """Keep the earliest delivery per publisher and digest, breaking ties by ``file_id``."""
    order_by = ["landed_at", "file_id"]
    return top_per_group(df, ["publisher", "digest"], order_by, 1, "_place").drop(
        "_place"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate every file against its publisher's feed schema in a single pass.

    Returns one row per file with all input columns except ``file_bytes``, plus:

    * ``status``: the first applicable of ``unreadable``, ``no_sheet``, ``missing_columns``,
      ``bad_value`` (an invalid value in a numeric column of a strict feed) and ``accepted``;
    * ``missing_columns``: the missing headers, separated by ``|``;
    * ``data_rows``: the row count of an accepted file;
    * ``reason``: a human-readable explanation of what to fix in a rejected file;
    * ``bad_row`` and ``bad_column``: the location of the first invalid value.
    """
    return _build_validation_results(
        _decode_files(files, {name: [pub.feed] for name, pub in PUBLISHERS.items()})
    )


def load_files(
    files: DataFrame, publisher: Publisher, only: DataFrame | None = None
) -> LoadResult:
    """Load a publisher's feed from its files, optionally limited to the file IDs in ``only``."""
    return load_sheets(files, publisher.name, [publisher.feed], only)[0]


def load_sheets(
    files: DataFrame,
    publisher: str,
    tables: Sequence[Table],
    only: DataFrame | None = None,
) -> list[LoadResult]:
    """Load multiple tables from a publisher's files, returning one result per table.

    Each file is decoded once, and its rows are materialized pending validation. File contents are
    never shuffled: if ``only`` is too large to broadcast, the filter is applied after decoding.
    """

    def decode(selected_files: DataFrame) -> DataFrame:
        publisher_files = selected_files.filter(col("publisher") == publisher)
        return materialize(
            _decode_files(publisher_files, {publisher: tables}), "decoded"
        )

    if only is None:
        decoded = decode(files)
    elif (file_ids := MaterialisedLookup(only.select("file_id"))).fits_broadcast:
        decoded = decode(join_lookup(files, file_ids, ["file_id"], "left_semi"))
    else:
        decoded = join_lookup(decode(files), file_ids, ["file_id"], "left_semi")
    return [
        _build_load_result(decoded.filter(col("part") == part), table)
        for part, table in enumerate(tables)
    ]


def _build_load_result(decoded: DataFrame, table: Table) -> LoadResult:
    error_rows = decoded.filter(
        col("problem").isNotNull() | col("bad_cell").isNotNull()
    )
    rows = decoded.filter(col("row_no").isNotNull())
    rows = join_lookup(
        rows, error_rows.select("file_id").distinct(), ["file_id"], "left_anti"
    )
    lines = rows.selectExpr(
        *decoded.drop(*_ROW_COLUMNS).columns,
        "row_no",
        *[f"get(cells, {index}) AS {name}" for index, name in enumerate(table.columns)],
    )
    return LoadResult(_build_validation_results(decoded), lines)


def _decode_files(files: DataFrame, tables: dict[str, Sequence[Table]]) -> DataFrame:
    """Decode files, setting ``bad_cell`` to each row's first invalid number for strict tables."""
    decoded = decode_sheets(
        files, {name: list(map(sheet_spec, tables[name])) for name in tables}
    )
    bad_cell = F.lit(None).cast("struct<header: string, kind: string, text: string>")
    for name in tables:
        for part, table in enumerate(tables[name]):
            if table.strict:
                matches_table = (col("publisher") == name) & (col("part") == part)
                bad_cell = F.when(matches_table, _first_invalid_cell(table)).otherwise(
                    bad_cell
                )
    return decoded.withColumn("bad_cell", bad_cell)


def _first_invalid_cell(table: Table) -> Column:
    numeric_cells = [
        F.struct(
            F.lit(field.header).alias("header"),
            F.lit(field.kind.name).alias("kind"),
            F.get("cells", index).alias("text"),
        )
        for index, field in enumerate(table.fields)
        if field.kind.is_numeric
    ]

    def is_invalid(cell: Column) -> Column:
        integer_check = F.when(
            cell.kind == ColumnType.WHOLE.name, ColumnType.WHOLE.is_junk(cell.text)
        )
        return integer_check.otherwise(ColumnType.NUMBER.is_junk(cell.text))

    return F.get(F.filter(F.array(*numeric_cells), is_invalid), 0)


def _build_validation_results(decoded: DataFrame) -> DataFrame:
    bad_row = F.when(col("bad_cell").isNotNull(), col("row_no"))
    file_columns = decoded.drop(*_ROW_COLUMNS).columns
    files = decoded.groupBy(*file_columns).agg(
        F.max("problem").alias("problem"),
        F.max("detail").alias("detail"),
        F.count("row_no").alias("rows"),
        F.min(bad_row).alias("bad_row"),
        F.min_by("bad_cell", bad_row).alias("bad_cell"),
    )
    status = F.coalesce(
        "problem", F.when(col("bad_row").isNull(), ACCEPTED).otherwise(BAD_VALUE)
    )
    bad_value_message = F.format_string(
        "row %d, column %s: %s is not a valid number",
        "bad_row",
        "bad_cell.header",
        "bad_cell.text",
    )
    return files.select(
        *file_columns,
        status.alias("status"),
        F.when(status == MISSING_COLUMNS, col("detail")).alias("missing_columns"),
        F.when(status == ACCEPTED, col("rows")).alias("data_rows"),
        F.when(status == MISSING_COLUMNS, F.concat(F.lit("absent headers: "), "detail"))
        .when(status == BAD_VALUE, bad_value_message)
        .otherwise(col("detail"))
        .alias("reason"),
        F.when(status == BAD_VALUE, col("bad_row")).alias("bad_row"),
        F.when(status == BAD_VALUE, F.col("bad_cell.header")).alias("bad_column"),
    )
