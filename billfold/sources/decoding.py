"""Decode workbooks and CSV files into rows of string cells.

This runs inside Spark tasks, one file at a time. Type casting, validation and loading are handled
in Spark; see ``billfold.sources.sheets``. Rows are streamed in batches, and columns are selected
with Arrow.
"""

import csv
import io
import itertools
import zipfile
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from billfold.sources.workbook import DateNumber, Number, Record, Workbook
from billfold.storage.in_tasks import open_file

UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
MISSING_COLUMNS = "missing_columns"

_TEXTS = pa.list_(pa.string())
_OUTCOME = {"problem": pa.string(), "detail": pa.string()}
DECODED = pa.schema(
    {"part": pa.int32(), "row_no": pa.int64(), "cells": _TEXTS, **_OUTCOME}
)
EXPLORED = pa.schema(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "headers": _TEXTS,
        "cells": _TEXTS,
    }
    | {"dated": pa.list_(pa.bool_()), **_OUTCOME}
)

_ROWS_PER_BATCH = 4096
_LONGEST_CELL = 2**31 - 1
# Standard library exceptions raised for corrupt archives, malformed XML or CSV, and bad encodings.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    csv.Error,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class SheetSpec(NamedTuple):
    """The sheet and columns to read from a file.

    Attributes:
        sheet: The sheet name or zero-based tab index. Ignored for CSV files.
        headers: The columns to return, in this order. Others are ignored.
        date_headers: The columns whose numeric workbook cells are serial dates.
        null_words: Cell values to treat as null.
    """

    sheet: str | int
    headers: tuple[str, ...]
    date_headers: frozenset[str]
    null_words: frozenset[str]


class FileRejectedError(Exception):
    """Raised when a file cannot be read as a table. ``args`` holds the error code and details."""


class Export:
    """A source file, given as bytes or a path. A workbook is opened once for all sheets."""

    def __init__(self, name: str, source: bytes | str):
        self._is_csv = name.lower().endswith(".csv")
        self._source = source
        self._workbook: Workbook | None = None

    @property
    def workbook(self) -> Workbook:
        self._workbook = self._workbook or Workbook(_open(self._source))
        return self._workbook

    @property
    def sheet_names(self) -> list[str | None]:
        return [None] if self._is_csv else self.workbook.sheet_names

    def sheet(self, sheet: str | int) -> tuple[list[str], Iterator[list[Record]]]:
        """Return a sheet's trimmed header row and an iterator over batches of its data rows."""
        if self._is_csv:
            csv.field_size_limit(_LONGEST_CELL)
            text_stream = io.TextIOWrapper(
                _open(self._source), encoding="utf-8-sig", newline=""
            )
            records = csv.reader(text_stream, strict=True)
        else:
            sheet_indices = [
                index
                for index, name in enumerate(self.sheet_names)
                if sheet in (index, name)
            ]
            if not sheet_indices:
                raise FileRejectedError(
                    NO_SHEET, f"the workbook has no sheet {sheet!r}"
                )
            records = self.workbook.records(sheet_indices[0])
        header = [(cell or "").strip() for cell in next(records, [])]

        def iter_batches() -> Iterator[list[Record]]:
            while batch := list(itertools.islice(records, _ROWS_PER_BATCH)):
                if self._is_csv and (max_cells := max(map(len, batch))) > len(header):
                    raise csv.Error(
                        f"a record has {max_cells} cells for {len(header)} headers"
                    )
                yield batch

        return header, iter_batches()

    def data_rows(self, spec: SheetSpec) -> Iterator[pa.ListArray]:
        """Yield batches of rows with a value in any requested column. Missing cells are null.

        Corruption can occur anywhere, so ``FileRejectedError`` may be raised after yielding rows.
        """
        try:
            header, batches = self.sheet(spec.sheet)
            if missing_headers := [name for name in spec.headers if name not in header]:
                # Read the remaining rows, since corruption takes precedence over missing headers.
                for _ in batches:
                    pass
                raise FileRejectedError(MISSING_COLUMNS, "|".join(missing_headers))
            date_indices = (
                [] if self._is_csv else list(map(header.index, spec.date_headers))
            )
            for batch in batches:
                for index, record in itertools.product(date_indices, batch):
                    if index < len(record) and isinstance(record[index], Number):
                        record[index] = self.workbook.as_time(record[index])
                cells, has_values = _select_cells(
                    batch, list(map(header.index, spec.headers)), spec.null_words
                )
                yield cells.filter(has_values)
        except _DAMAGE as error:
            raise _unreadable_file_error(error) from error


def read_header(file_name: str, source: bytes | str, sheet: str | int) -> list[str]:
    """Return a sheet's trimmed header row, or an empty list if it cannot be read."""
    try:
        return Export(file_name, source).sheet(sheet)[0]
    except (FileRejectedError, *_DAMAGE):
        return []


def decode_batches(
    batches: Iterator[pa.RecordBatch], specs: Mapping[str, Sequence[SheetSpec]]
) -> Iterator[pa.RecordBatch]:
    """Decode files into ``DECODED`` rows by publisher spec, ending each spec with a status row."""

    def decode_file(export: Export, publisher: str) -> Iterator[dict]:
        if publisher not in specs:
            yield {
                "part": [0],
                "problem": [UNREADABLE],
                "detail": ["the publisher is unknown"],
            }
        for spec_index, spec in enumerate(specs.get(publisher, [])):
            row_no, error_code, detail = 1, None, None
            try:
                for cells in export.data_rows(spec):
                    row_numbers = np.arange(row_no, row_no + len(cells))
                    yield {
                        "part": [spec_index] * len(cells),
                        "row_no": row_numbers,
                        "cells": cells,
                    }
                    row_no += len(cells)
            except FileRejectedError as error:
                error_code, detail = error.args
            yield {"part": [spec_index], "problem": [error_code], "detail": [detail]}

    return _map_files(batches, decode_file, DECODED)


def explore_batches(
    batches: Iterator[pa.RecordBatch], null_words: frozenset[str]
) -> Iterator[pa.RecordBatch]:
    """Decode files into ``EXPLORED`` rows: each sheet's headers and data rows, plus any error."""

    def explore_file(export: Export, _: str) -> Iterator[dict]:
        try:
            for sheet_no, sheet_name in enumerate(export.sheet_names, 1):
                header, record_batches = export.sheet(sheet_no - 1)
                yield {
                    "sheet_no": [sheet_no],
                    "sheet_name": [sheet_name],
                    "headers": [header],
                }
                column_indices = [
                    index if name else _LONGEST_CELL
                    for index, name in enumerate(header)
                ]
                for batch in record_batches:
                    cells, has_values = _select_cells(batch, column_indices, null_words)
                    non_empty_rows = itertools.compress(batch, has_values)
                    columns = {
                        "sheet_no": [sheet_no] * has_values.sum(),
                        "cells": cells.filter(has_values),
                    }
                    if sheet_name is not None:
                        columns["dated"] = [
                            [isinstance(cell, DateNumber) for cell in row]
                            for row in non_empty_rows
                        ]
                    yield columns
        except _DAMAGE as error:
            yield {
                name: [value]
                for name, value in zip(_OUTCOME, _unreadable_file_error(error).args)
            }

    return _map_files(batches, explore_file, EXPLORED)


def _map_files(
    batches: Iterator[pa.RecordBatch],
    read_file: Callable[[Export, str], Iterator[dict]],
    result_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield ``read_file`` results for each file, keeping all input columns except ``file_bytes``."""
    for file_batch in batches:
        metadata = file_batch.drop_columns(["file_bytes"])
        for index, file in enumerate(metadata.to_pylist()):
            content = file_batch["file_bytes"][index].as_py()
            export = Export(
                file["file_name"], file["file_path"] if content is None else content
            )
            for columns in read_file(export, file["publisher"]):
                row_count = max(map(len, columns.values()))
                output_batch = metadata.take(pa.repeat(index, row_count))
                for field in result_schema:
                    values = columns.get(field.name, pa.nulls(row_count, field.type))
                    output_batch = output_batch.append_column(
                        field, pa.array(values, field.type)
                    )
                yield output_batch


def _select_cells(
    records: list[Record], column_indices: list[int], null_words: frozenset[str]
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each record's selected cells (null if missing) and a mask of the non-empty rows."""
    rows = pa.array(records, _TEXTS)
    offsets = rows.offsets.to_numpy()[:, None]
    flat_indices = offsets[:-1] + np.array(column_indices, np.int64)
    cells = rows.values.take(
        pa.array(flat_indices.ravel(), mask=(flat_indices >= offsets[1:]).ravel())
    )
    cells = pc.if_else(pc.is_in(cells, pa.array(["", *null_words])), None, cells)
    has_values = (
        cells.is_valid()
        .to_numpy(zero_copy_only=False)
        .reshape(flat_indices.shape)
        .any(axis=1)
    )
    return (
        pa.ListArray.from_arrays(np.arange(len(offsets)) * len(column_indices), cells),
        has_values,
    )


def _open(source: bytes | str) -> BinaryIO:
    return io.BytesIO(source) if isinstance(source, bytes) else open_file(source)


def _unreadable_file_error(error: Exception) -> FileRejectedError:
    return FileRejectedError(UNREADABLE, f"{type(error).__name__}: {error}")
