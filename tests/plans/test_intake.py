"""Tests for ingesting landed files. The corrupt files are synthetic."""

from datetime import date
from decimal import Decimal

from billfold.plans import intake
from billfold.sources.inputs import InputFiles, Inputs
from billfold.sources.lists import Lists
from billfold.sources.schemas import (
    INVOICE_FEED,
    JOB_FEED,
    LINE_FEED,
    ORDER_FEED,
    REPORT_LISTS,
)
from tests.support.files import make_csv_bytes, make_landed_file, sheet, workbook
from tests.support.frames import assert_rows
from tests.support.tables import make_job_line


def orders(*lines: dict) -> bytes:
    return workbook({"Notes": [], "Raw": sheet(ORDER_FEED, lines)})


def make_invoice_workbook(*amounts: object) -> bytes:
    return workbook(
        {"Any": sheet(INVOICE_FEED, [{"revenue": a} for a in amounts]), "Raw": []}
    )


def test_file_check_assigns_first_applicable_status(spark, folder, output):
    header, invalid_row = sheet(ORDER_FEED, [{"net": "$5"}])
    files = [
        (
            "Birch",
            orders(
                {"ad_no": "12.0", "net": " ", "publication_date": "TBD"}, {"pat": "a"}
            ),
        ),
        ("Birch", orders()),
        ("Birch", orders({"ad_no": 1.5})),
        ("Birch", workbook({"Raw": [header[1:-1], invalid_row[1:-1]]})),
        ("Birch", workbook({"Data": [header]})),
        ("Birch", orders()[:-30]),
        ("birch", orders()),
        ("Dogwood", make_invoice_workbook(1.5, "1,200")),
        (
            "Alder",
            workbook({"Raw": sheet(JOB_FEED, [make_job_line("ADJ", "$5")] * 5000)}),
        ),
    ]
    folder.add(
        landed_files=[
            make_landed_file(file_id, *file) for file_id, file in enumerate(files)
        ]
    )
    assert_rows(
        intake.landed_file_check(spark, folder, output),
        [
            (0, "Birch", "accepted", None, 2),
            (1, "Birch", "accepted", None, 0),
            (2, "Birch", "bad_value", None, None),
            (3, "Birch", "missing_columns", "Booking person|% disc.", None),
            (4, "Birch", "no_sheet", None, None),
            (5, "Birch", "unreadable", None, None),
            (6, "birch", "unreadable", None, None),
            (7, "Dogwood", "bad_value", None, None),
            (8, "Alder", "accepted", None, 5000),
        ],
    )
    status_rows = spark.read.parquet(f"{output}/verdicts").collect()
    assert all(bool(row.reason) == (row.status != "accepted") for row in status_rows)


def test_job_lines_parse_identically_across_file_formats(spark, folder, output):
    typed_line = {
        "job_number": 7,
        "child_acct_no": 41,
        "first_issue_date": date(2025, 3, 1),
        "revenue": 1.5,
    }
    text_line = {
        "job_number": "7.0",
        "child_acct_no": "41",
        "first_issue_date": "3/1/25",
        "revenue": " 1.50",
    }
    invalid_line = {
        "job_number": 1.5,
        "child_acct_no": " 007",
        "first_issue_date": "TBD",
        "revenue": "N/A",
    }
    reordered_sheet = [
        row[::-1] for row in sheet(JOB_FEED, [text_line, {}, invalid_line])
    ]
    folder.add(
        landed_files=[
            make_landed_file(
                1,
                "Alder",
                workbook({"Raw": sheet(JOB_FEED, [typed_line, invalid_line])}),
            ),
            make_landed_file(
                2, "Alder", workbook({"Notes": [], "Raw": reordered_sheet}, "styled")
            ),
            make_landed_file(3, "Alder", make_csv_bytes(reordered_sheet), "csv"),
            make_landed_file(
                4,
                "Alder",
                make_csv_bytes(sheet(JOB_FEED, [text_line] * 5000)) + b'"unclosed',
                "csv",
            ),
            make_landed_file(5, "Birch", orders({"pat": "a"})),
        ]
    )
    expected_lines = [
        (1, 7, "41", date(2025, 3, 1), Decimal("1.5")),
        (2, None, " 007", None, None),
    ]
    assert_rows(
        intake.ingest_job_workbooks(spark, folder, output),
        [(file_id, *line) for file_id in (1, 2, 3) for line in expected_lines],
        *("file_id", "row_no", *typed_line),
    )
    assert_rows(
        spark.read.parquet(f"{output}/quarantine"),
        [(4, "unreadable")],
        "file_id",
        "status",
    )


def test_invalid_number_quarantines_order_file_with_cell_location(
    spark, folder, output
):
    valid_line = {"order_no": "12.0", "net": 0.00005, "publication_date": "open"}
    invalid_workbook = orders(valid_line, {"gross": "(5)", "net": "x"}, {"ad_no": "x"})
    folder.add(
        landed_files=[
            make_landed_file(1, "Birch", orders(valid_line)),
            make_landed_file(2, "Birch", invalid_workbook),
        ]
    )
    lines_df = intake.ingest_order_workbooks(spark, folder, output)
    assert_rows(lines_df, [(1, 12, Decimal("0.0001"), None)], "file_id", *valid_line)
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert_rows(quarantine_df, [(2, 2, "Gross")], "file_id", "bad_row", "bad_column")


def test_line_exports_do_not_truncate_long_notes(spark, folder):
    line = {
        "order_urn": "007",
        "booking_notes": 'a "b",\r\n\\' * 30_000,
        "insert_net_price": "$5",
    }
    folder.add(
        landed_files=[
            make_landed_file(
                1, "Cedar", make_csv_bytes(sheet(LINE_FEED, [line])), "CSV"
            )
        ]
    )
    assert_rows(
        intake.ingest_line_exports(spark, folder),
        [("007", line["booking_notes"], None)],
        *line,
    )


def test_ingested_row_counts_match_file_check_on_sample_data(spark, sample_dir):
    status_rows = (
        intake.landed_file_check(spark, sample_dir).filter("data_rows > 0").collect()
    )
    loaders = {
        "Alder": intake.ingest_job_workbooks,
        "Birch": intake.ingest_order_workbooks,
    }
    for publisher, load in loaders.items():
        expected = [
            (row.file_id, row.data_rows)
            for row in status_rows
            if row.publisher == publisher
        ]
        assert expected
        assert_rows(load(spark, sample_dir).groupBy("file_id").count(), expected)


def test_unparseable_cells_are_recorded_with_raw_values(spark, folder, output):
    folder.add(
        job_feed=[make_job_line("1.5", " $5", inches=" "), make_job_line(7, None)]
    )
    lines_df = intake.typed_job_lines(spark, folder, output)
    assert_rows(lines_df, [(1, "job_number,revenue"), (2, None)], "seq", "junk_columns")
    invalid_cells_df = spark.read.parquet(f"{output}/junk_cells")
    assert_rows(invalid_cells_df, [(1, "job_number", "1.5"), (1, "revenue", " $5")])


def test_list_ingestion_preserves_raw_values_and_row_order(spark, tmp_path, output):
    for table in REPORT_LISTS:
        (tmp_path / f"{table.name}.csv").write_bytes(make_csv_bytes(sheet(table, [])))
    agents = [
        ["Job #", "MSP Agent"],
        [" 007", 'a "b"\r\nc'],
        ["NA", ""],
        ["7.0"],
        ["7.0"],
    ]
    (tmp_path / "job_agents.csv").write_bytes(make_csv_bytes(agents))
    calendar = [["Period", "Alder Date"], [3, date(2019, 3, 4)]]
    (tmp_path / "kept.xlsx").write_bytes(workbook({"Notes": [], "Periods": calendar}))
    input_files = InputFiles(
        tmp_path, {"fiscal_calendar": "kept.xlsx"}, {"fiscal_calendar": "Periods"}
    )
    assert_rows(
        intake.ingest_list_files(spark, input_files, output),
        [
            ("job_agents", 1, "order_number", " 007"),
            ("job_agents", 1, "salesperson", 'a "b"\r\nc'),
            ("job_agents", 2, "order_number", "7.0"),
            ("job_agents", 3, "order_number", "7.0"),
            ("fiscal_calendar", 1, "Period", "3"),
            ("fiscal_calendar", 1, "Alder Date", "2019-03-04 00:00:00"),
        ],
    )
    stored_lists = Lists(Inputs(spark, output), "Alder")
    assert stored_lists.sizes("job_agents", "calendar") == {
        "job_agents": 3,
        "calendar": 1,
    }
