"""Tests for decoding individual files. The corrupt files are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billfold.sources.decoding import Export, FileRejectedError, SheetSpec
from tests.support.files import RawCell, make_csv_bytes, workbook

SPEC = SheetSpec("Raw", ("Name", "Day"), frozenset({"Day"}), frozenset({"NA"}))
HEADER = list(SPEC.headers)
VALID_WORKBOOK = workbook({"Raw": [HEADER, ["a", "b"]], "Notes": [[123456]]})


def rows(content: bytes, file_name: str = "a.xlsx", spec: SheetSpec = SPEC) -> list:
    return [
        row
        for batch in Export(file_name, content).data_rows(spec)
        for row in batch.to_pylist()
    ]


@settings(max_examples=100)
@given(
    st.lists(st.lists(st.text('a0 ,"\\\n<&é😀', min_size=1), min_size=2, max_size=2))
)
def test_text_round_trips_in_all_storage_formats(table):
    for string_storage in ("shared", "inline", "styled"):
        assert rows(workbook({"Raw": [HEADER, *table]}, string_storage)) == table
    assert rows(make_csv_bytes([HEADER, *table], "\n"), "a.csv") == table
    assert rows(b"\xef\xbb\xbf" + make_csv_bytes([HEADER, *table]), "a.CSV") == table


def test_headers_are_trimmed_and_leftmost_duplicate_is_used():
    table = [
        ["Day\t", "Extra", *[None] * 30, " Name", "Name"],
        ["d", "x", *[None] * 30, "left", "right"],
    ]
    assert (
        rows(workbook({"Raw": table}))
        == rows(make_csv_bytes(table), "a.csv")
        == [["left", "d"]]
    )


def test_skips_rows_where_all_selected_columns_are_null():
    table = [[*HEADER, "Extra"], [], ["NA", "", "x"], [" "], [None, " NA"]]
    assert (
        rows(workbook({"Raw": table}))
        == rows(make_csv_bytes(table), "a.csv")
        == [
            [" ", None],
            [None, " NA"],
        ]
    )


@pytest.mark.parametrize(
    ("cell", "as_text", "as_day"),
    [
        (date(2025, 3, 1), "45717", "2025-03-01 00:00:00"),
        (45717.5, "45717.5", "2025-03-01 12:00:00"),
        ("45717", "45717", "45717"),
        (1e30, "1e+30", "1e+30"),
        (RawCell("><f>1+1</f><v>2</v>"), "2", "1900-01-01 00:00:00"),
        (RawCell('t="str"><f>A1</f><v>text</v>'), "text", "text"),
        (RawCell('t="b"><v>1</v>'), "True", "True"),
        (
            RawCell('t="d"><v>2025-03-01T09:30:00.000Z</v>'),
            *["2025-03-01 09:30:00"] * 2,
        ),
        ("a_x000D_b", "a\rb", "a\rb"),
    ],
)
def test_decodes_workbook_cell_types(cell, as_text, as_day):
    assert rows(workbook({"Raw": [HEADER, [cell, cell]]})) == [[as_text, as_day]]


def test_error_cells_and_formulas_without_cached_values_are_null():
    cells = [RawCell('t="e"><v>#DIV/0!</v>'), RawCell("><f>1+1</f>")]
    assert rows(workbook({"Raw": [HEADER, cells]})) == []


def test_supports_1904_date_system():
    content = workbook(
        {"Raw": [HEADER, [None, 1]]}, settings='<workbookPr date1904="1"/>'
    )
    assert rows(content) == [[None, "1904-01-02 00:00:00"]]


def test_selects_sheet_by_exact_name_or_index():
    content = workbook({"raw": [HEADER, ["first"]], "Raw": [HEADER, ["second"]]})
    assert rows(content) == [["second", None]]
    assert rows(content, spec=SPEC._replace(sheet=0)) == [["first", None]]


@pytest.mark.parametrize(
    ("name", "content", "problem"),
    [
        ("cut off.xlsx", VALID_WORKBOOK[:-40], "unreadable"),
        (
            "other sheet damaged.xlsx",
            VALID_WORKBOOK.replace(b"123456", b"654321"),
            "unreadable",
        ),
        ("bad xml.xlsx", workbook({"Raw": [HEADER, [RawCell("><v>")]]}), "unreadable"),
        (
            "bad text index.xlsx",
            workbook({"Raw": [[RawCell('t="s"><v>9</v>')]]}),
            "unreadable",
        ),
        ("not a workbook.txt", b"Name,Day\n", "unreadable"),
        ("latin.csv", "Name,Day\nCafé,1\n".encode("latin-1"), "unreadable"),
        ("unclosed.csv", b'Name,Day\n"a,1\n', "unreadable"),
        ("overlong and lacking a header.csv", b"Name\na\na,1\n", "unreadable"),
        ("renamed.xlsx", workbook({"Raw ": [HEADER]}), "no_sheet"),
        ("blank sheet.xlsx", workbook({"Raw": []}), "missing_columns"),
        ("lower case.csv", b"name,Day\n", "missing_columns"),
        ("empty.csv", b"", "missing_columns"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_files_are_rejected_with_expected_status(name, content, problem):
    with pytest.raises(FileRejectedError) as exc_info:
        rows(content, name)
    assert exc_info.value.args[0] == problem
