"""Helpers for building test workbooks and CSV exports."""

import csv
import datetime
import io
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

from billfold.sources.schemas import Table

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Style 0 is a currency format; style 1 is a date format.
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="[Red]0.00&quot; USD&quot;"/>'
    '<numFmt numFmtId="165" formatCode="yyyy-mm-dd"/></numFmts>'
    '<cellXfs><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


class RawCell(str):
    """Raw cell XML following the cell reference, such as ``t="e"><v>#N/A</v>``."""


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        65 + index % 26
    )


def workbook(
    sheets: dict[str, Sequence[Sequence]],
    string_storage: str = "shared",
    settings: str = "",
) -> bytes:
    """Build an ``.xlsx`` file with ``shared``, ``inline`` or ``styled`` (rich text) strings."""
    shared_strings = []

    def render_cell(value: object) -> str:
        if isinstance(value, RawCell):
            return value
        if isinstance(value, datetime.date):
            return f's="1"><v>{(value - datetime.date(1899, 12, 30)).days}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text_xml = f"<t>{escape(value)}</t>"
        if string_storage == "inline":
            return f't="inlineStr"><is>{text_xml}</is>'
        if string_storage == "styled":
            runs = "".join(
                f"<r><rPr/><t>{escape(run)}</t></r>" for run in (value[:2], value[2:])
            )
            text_xml = f"{runs}<rPh><t>phonetic guide</t></rPh>"
        shared_strings.append(f"<si>{text_xml}</si>")
        return f't="s"><v>{len(shared_strings) - 1}</v>'

    def render_row(row_number: int, values: Sequence) -> str:
        non_null_cells = [
            (_column_letters(index), value)
            for index, value in enumerate(values)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{column}{row_number}" {render_cell(value)}</c>'
            for column, value in non_null_cells
        )
        return f'<row r="{row_number}">{cells_xml}</row>'

    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="text" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/text.xml"/>'
    rels_xml += (
        f'<Relationship Id="look" Type="{_DOCUMENT_RELS_NS}/styles" Target="look.xml"/>'
    )
    parts["xl/look.xml"] = f'<styleSheet xmlns="{_MAIN_NS}">{_STYLES}</styleSheet>'
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        # Number the parts in reverse tab order to simulate a workbook with reordered sheets.
        target = f"worksheets/sheet{len(sheets) - sheet_index}.xml"
        rows_xml = "".join(
            render_row(row_number, values) for row_number, values in enumerate(rows, 1)
        )
        body = f"<sheetData>{rows_xml}</sheetData>"
        parts[f"xl/{target}"] = f'<worksheet xmlns="{_MAIN_NS}">{body}</worksheet>'
        sheets_xml += f'<sheet name={quoteattr(name)} sheetId="{sheet_index + 1}" r:id="s{sheet_index}"/>'
        rels_xml += f'<Relationship Id="s{sheet_index}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="{target}"/>'
    parts["xl/text.xml"] = f'<sst xmlns="{_MAIN_NS}">{"".join(shared_strings)}</sst>'
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def make_csv_bytes(rows: Sequence[Sequence], line_terminator: str = "\r\n") -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue().encode()


def sheet(table: Table, records: Sequence[dict]) -> list[list]:
    """Return the table's header row followed by one row per record."""
    return [
        list(table.headers.values()),
        *[list(map(record.get, table.columns)) for record in records],
    ]


def make_landed_file(
    file_id: int, publisher: str, content: bytes, suffix: str = "xlsx", day: int = 1
) -> dict:
    return {
        "file_id": file_id,
        "publisher": publisher,
        "file_name": f"export {file_id}.{suffix}",
        "landed_at": datetime.datetime(2025, 1, day),
        "file_bytes": content,
    }
