"""Read job inputs (feeds, reference lists and landed files) from an input folder.

A table ``name`` is stored as ``name.parquet``, ``name.csv`` or ``name.xlsx``, unless ``InputFiles``
overrides the path. Each may be a single file or a folder of files. Columns may use their schema
names or their original headers. Landed files are stored at any depth under
``landing/<publisher>/``, or as rows of ``landed_files.parquet``.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from billfold.errors import MissingInputError, ColumnTypeMismatchError
from billfold.functions import SEQ, col
from billfold.operators.coercion import (
    ColumnType,
    coerce_lenient,
    coerce_strict,
    require_numeric_types,
)
from billfold.operators.columns import require_columns
from billfold.operators.revenue_dates import PERIOD_ALIASES
from billfold.sources.csv_files import read_csv
from billfold.sources.landing import read_landing_folder
from billfold.sources.schemas import (
    EXPORT_DATE,
    FEEDS,
    STACKED_ORDER_LISTS,
    TABLES,
    Table,
)
from billfold.sources.sheets import read_workbooks
from billfold.storage.files import exists

_SUFFIXES = ("parquet", "csv", "xlsx")
_LANDED_FILE_COLUMNS = ("file_id", "publisher", "file_name", "landed_at", "file_bytes")


@dataclass(frozen=True)
class InputFiles(os.PathLike):
    """An input folder with read options. Any job accepts this in place of a path.

    Attributes:
        folder: The input folder.
        files: Path overrides by table name, either absolute or relative to the folder.
        sheets: Sheet overrides by table name, either a sheet name or a zero-based index.
        split_csv: Allow multiple tasks to read one CSV feed file. Only safe if no cell contains
            a line break.
    """

    folder: str | os.PathLike
    files: Mapping[str, str] = field(default_factory=dict)
    sheets: Mapping[str, str | int] = field(default_factory=dict)
    split_csv: bool = False

    def __post_init__(self):
        if unknown_tables := sorted(
            {*self.files, *self.sheets} - {table.name for table in TABLES}
        ):
            raise MissingInputError(f"no table is called {', '.join(unknown_tables)}")

    def __fspath__(self) -> str:
        return os.fspath(self.folder)


class Inputs:
    """Loads each table in an input folder at most once and validates its columns.

    With ``by_export``, every feed line must have the ``export_date`` of its source export.
    """

    def __init__(
        self, spark: SparkSession, folder: str | os.PathLike, by_export: bool = False
    ):
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")
        self._choices = folder if isinstance(folder, InputFiles) else InputFiles(folder)
        self._by_export = by_export
        self._opened: dict[str, DataFrame] = {}

    def has(self, table: Table) -> bool:
        return self._find(table) is not None

    def raw(self, table: Table) -> DataFrame:
        """Return the table as stored, with headers renamed to schema column names.

        Raises if the table is missing, lacks a column, or is strict and has a mistyped numeric
        column.
        """
        if table.name not in self._opened:
            self._opened[table.name] = self._open(table)
        return self._opened[table.name]

    def typed(self, table: Table) -> DataFrame:
        """Return the table cast to its declared types."""
        return table.typed(self.raw(table))

    def order_list(self, table: Table) -> DataFrame:
        """Read an order list from its override path, else the stacked table, else its own file."""
        if table.name in self._choices.files or not self.has(STACKED_ORDER_LISTS):
            return self.raw(table)
        entries = self.raw(STACKED_ORDER_LISTS).filter(col("list_name") == table.name)
        return require_columns(
            entries, table.required_columns, STACKED_ORDER_LISTS.name
        )

    def landed_files(
        self, publisher: str | None = None, by_content: bool = True
    ) -> DataFrame:
        """Return one row per landed export file, optionally filtered by publisher.

        See ``read_landing_folder`` for ``by_content``.
        """
        landing_dir = f"{self.folder}/landing"
        table_path = f"{self.folder}/landed_files.parquet"
        if exists(self.spark, landing_dir):
            files = read_landing_folder(self.spark, landing_dir, publisher, by_content)
        elif exists(self.spark, table_path):
            files = require_columns(
                self.spark.read.parquet(table_path), _LANDED_FILE_COLUMNS, table_path
            )
            files = files.select(*_LANDED_FILE_COLUMNS)
        else:
            raise MissingInputError(f"neither {landing_dir} nor {table_path} exists")
        return files.filter(col("publisher") == publisher) if publisher else files

    def _find(self, table: Table) -> str | None:
        if override := self._choices.files.get(table.name):
            path = (
                override
                if override.startswith("/") or ":/" in override
                else f"{self.folder}/{override}"
            )
            if not exists(self.spark, path):
                raise MissingInputError(
                    f"{path}, the file of {table.name}, does not exist"
                )
            return path.rstrip("/")
        paths = (f"{self.folder}/{table.name}.{suffix}" for suffix in _SUFFIXES)
        return next((path for path in paths if exists(self.spark, path)), None)

    def _open(self, table: Table) -> DataFrame:
        path = self._find(table)
        if path is None:
            raise MissingInputError(
                f"{self.folder} holds no {table.name} ({', '.join(_SUFFIXES)})"
            )
        df = _rename_headers(self._read(path, table), table)
        require_columns(df, [SEQ] * table.ordered + table.required_columns, table.name)
        if self._by_export and table in FEEDS:
            df = _parse_export_dates(df, table.name)
        if not table.strict:
            return df
        if path.endswith(".parquet"):
            return require_numeric_types(df, table.numeric_kinds, table.name)
        return coerce_strict(df, table.numeric_kinds, table.name)

    def _read(self, path: str, table: Table) -> DataFrame:
        if path.endswith(".parquet"):
            return self.spark.read.parquet(path)
        if path.lower().endswith(".csv") and table in FEEDS:
            return read_csv(
                self.spark, path, line_breaks_in_cells=not self._choices.split_csv
            )
        column_types = {
            name: f.kind for f in table.fields for name in (f.name, f.header)
        }
        column_types |= {SEQ: ColumnType.WHOLE, EXPORT_DATE: ColumnType.DAY}

        def is_date_column(header: str) -> bool:
            return (
                header not in PERIOD_ALIASES
                and column_types.get(header, table.undeclared).is_temporal
            )

        sheet = self._choices.sheets.get(table.name, table.sheet)
        return read_workbooks(self.spark, path, sheet, is_date_column)


def _rename_headers(df: DataFrame, table: Table) -> DataFrame:
    columns = df.columns
    renames = {
        header: name for name, header in table.headers.items() if name not in columns
    }
    return (
        df.toDF(*[renames.get(header.strip(), header) for header in columns])
        if renames
        else df
    )


def _parse_export_dates(df: DataFrame, feed_name: str) -> DataFrame:
    """Cast ``export_date`` to a date if needed, raising if the cast leaves any nulls."""
    if (
        dict(require_columns(df, [EXPORT_DATE], feed_name).dtypes)[EXPORT_DATE]
        == ColumnType.DAY.value
    ):
        return df
    parsed = coerce_lenient(df, {EXPORT_DATE: ColumnType.DAY})
    if null_count := parsed.filter(col(EXPORT_DATE).isNull()).count():
        raise ColumnTypeMismatchError(
            feed_name, {EXPORT_DATE: f"{null_count} cells hold no day"}
        )
    return parsed
