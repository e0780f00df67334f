"""Check that every file in an on-disk landing folder is accounted for. Corrupt files are synthetic."""

import hashlib
from datetime import date
from pathlib import Path

import pytest
from billfold.plans import intake, reports
from billfold.sources.listing import INLINE_LIMIT
from billfold.sources.schemas import INVOICE_FEED, JOB_FEED
from tests.support.files import make_csv_bytes, sheet, workbook
from tests.support.frames import assert_rows
from tests.support.tables import make_job_line


@pytest.fixture
def land(folder, configure):
    """Return a landing folder file writer, with Spark's binaryFile reader limited to 10 kB."""
    configure(INLINE_LIMIT, 10_000)
    configure("spark.sql.sources.binaryFile.maxLength", 10_000)

    def write_file(relative_path: str, content: bytes) -> None:
        path = Path(folder, "landing", relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)

    return write_file


def make_invoice_workbook(*amounts: object) -> bytes:
    return workbook({"Export": sheet(INVOICE_FEED, [{"revenue": a} for a in amounts])})


def test_every_file_is_loaded_or_rejected_with_a_reason(spark, folder, land, output):
    land("Dogwood/export.xlsx", make_invoice_workbook(1))
    land("Dogwood/2025-09/export.xlsx", make_invoice_workbook(2))
    land("Dogwood/large 100%.xlsx", make_invoice_workbook(*[3] * 500))
    land(
        "Dogwood/large.csv", make_csv_bytes(sheet(INVOICE_FEED, [{"revenue": 4}] * 500))
    )
    land("Dogwood/empty 100%.xlsx", b"")
    land("stray.xlsx", make_invoice_workbook(9))
    expected_lines = [(1,), (2,), *[(3,), (4,)] * 500]
    assert_rows(
        intake.ingest_invoice_workbooks(spark, folder, output),
        expected_lines,
        "revenue",
    )

    land("Dogwood/export.xlsx", make_invoice_workbook(5))
    land("Dogwood/large again.xlsx", make_invoice_workbook(*[3] * 500))
    assert_rows(
        intake.ingest_invoice_workbooks(spark, folder, output),
        [*expected_lines, (5,)],
        "revenue",
    )
    (rejected,) = spark.read.parquet(f"{output}/quarantine").collect()
    assert (
        rejected.file_name == "empty 100%.xlsx" and "not a zip file" in rejected.reason
    )

    expected_statuses = [
        *[("Dogwood", "accepted")] * 5,
        ("Dogwood", "unreadable"),
        ("", "unreadable"),
    ]
    assert_rows(
        intake.landed_file_check(spark, folder),
        expected_statuses,
        "publisher",
        "status",
    )


def test_rerun_removes_report_of_newly_rejected_workbook(spark, folder, land, output):
    markets = [["Pub", "Market"], ["Gazette", "East"]]
    for job_number in (1, 2):
        lines = sheet(JOB_FEED, [make_job_line(job_number, 5)])
        land(
            f"Alder/{job_number}.xlsx",
            workbook({"Raw": lines, "Pub Market List": markets}),
        )
    assert reports.job_report_per_workbook(spark, folder, output).count() == 2
    land("Alder/1.xlsx", b"damaged")
    assert_rows(
        reports.job_report_per_workbook(spark, folder, output),
        [("East2",)],
        "job_number",
    )


def test_profiles_all_sheets_and_headers_without_declared_schema(
    spark, tmp_path, output
):
    day = date(2025, 3, 1)
    table = [
        [" Id ", "Id", None, "Day", "Mixed", "Yes", "Gap", "Big"],
        [1, "2.5", "ignored", day, day, " TRUE", " ", 1e13],
        [None, "NA", "no row: this column has no header"],
        [" -2", 3, None, None, 45000, "false", 7, 1],
    ]
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    (exports_dir / "a.xlsx").write_bytes(
        workbook({"Blank": [], "Data": table, "Bare": [["Note"]]})
    )
    (exports_dir / "b.csv").write_bytes(make_csv_bytes([["When"], ["2025-03-01"]]))
    (exports_dir / "overlong.csv").write_bytes(b"a\n" + b"1\n" * 5000 + b"1,2\n")
    assert_rows(
        intake.profile_landed_files(spark, exports_dir, output).drop("file_id"),
        [
            (2, "Data", 1, "Id", 2, 0, "int"),
            (2, "Data", 2, "Id", 2, 0, "float"),
            (2, "Data", 4, "Day", 2, 1, "datetime64[ns]"),
            (2, "Data", 5, "Mixed", 2, 0, "str"),
            (2, "Data", 6, "Yes", 2, 0, "bool"),
            (2, "Data", 7, "Gap", 2, 1, "float"),
            (2, "Data", 8, "Big", 2, 0, "str"),
            (3, "Bare", 1, "Note", 0, 0, "float"),
            (1, None, 1, "When", 1, 0, "str"),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{output}/unreadable"), [("overlong.csv",)], "file_name"
    )
