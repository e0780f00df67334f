"""Tests for report jobs: input validation, source formats and output files."""

import csv
import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from billfold.errors import (
    MissingColumnsError,
    UnusableReferenceListError,
)
from billfold.plans import reports
from billfold.sources.schemas import JOB_FEED
from tests.support.files import make_csv_bytes, make_landed_file, sheet, workbook
from tests.support.frames import assert_rows
from tests.support.tables import account, make_job_line, make_order_list_entry


def get_file_mtimes(folder) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def make_alder_workbook(lines: list[dict], market: str | None = "East") -> bytes:
    markets = (
        {"Pub Market List": [["Market", "Pub"], [market, "gazette"]]} if market else {}
    )
    return workbook({**markets, "Raw": sheet(JOB_FEED, lines)})


def test_job_report_applies_rules_in_order_and_counts_matches(spark, folder, output):
    common_fields = {
        "child_acct_no": "41",
        "first_issue_date": "3/1/25",
        "period_no": "1",
        "fiscal_year": "2023",
    }
    folder.add(
        job_feed=[
            make_job_line(1, 5, **common_fields, full_name_lf="Assigned, Not"),
            make_job_line(2, 5, **common_fields, ad_type="Legal Notice"),
            make_job_line(3, 5, **common_fields, ad_type="Legal Notice"),
            make_job_line(None, 5),
        ],
        strategic_accounts=[account("Alder", "2026-01-01", account_number="41.0")],
        order_lists=[
            make_order_list_entry("strategic", "3", company="Alder"),
            make_order_list_entry("strategic", "2", company="Birch"),
            make_order_list_entry("strategic", "<NA>", company="Alder"),
            make_order_list_entry("job_agents", "1", salesperson="Bell, Bo"),
        ],
    )
    assert_rows(
        reports.job_report(spark, folder, output, as_of=date(2031, 6, 1)),
        [
            ("East1", "MSP", 1, "1/7/31"),
            ("East2", "Non-MSP", 0, "1/7/31"),
            ("East3", "Non-MSP", 1, "1/7/31"),
            ("East<NA>", "Non-MSP", 0, None),
        ],
        *("job_number", "msp_label", "verified_strategic", "revenue_date"),
    )
    counts = json.loads(Path(output, "match_counts.json").read_text())
    assert counts["usable_list_rows"] == {
        "strategic_accounts": 2,
        "welcome_back": 1,
        "calendar": 1,
    }
    expected = {
        "jobs": 4,
        "placeholder_hits": 1,
        "strategic_flagged": 3,
        "strategic_forced": 1,
    }
    assert counts["matches"].items() >= expected.items()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (reports.job_report, "strategic_accounts"),
        (reports.job_report, "order_lists"),
        (reports.job_report, "fiscal_calendar"),
        (reports.job_report_per_workbook, "fiscal_calendar"),
        (reports.job_strategic_flags, "strategic_accounts"),
        (reports.job_welcome_back, "order_lists"),
        (reports.job_revenue_dates, "fiscal_calendar"),
        (reports.publish_dashboard_files, "strategic_accounts"),
    ],
)
def test_reference_list_without_usable_rows_raises(spark, folder, job, table):
    undated_row = {
        "company": "Alder Birch Cedar",
        "list_name": "welcome_back",
        "period_num": "1",
    }
    with pytest.raises(UnusableReferenceListError):
        job(spark, folder.replace(**{table: [undated_row]}))


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (reports.job_report, "job_feed", "ad_type"),
        (reports.job_report, "rep_roster", "systems"),
        (reports.job_report, "fiscal_calendar", "period_num"),
        (reports.invoice_report, "invoice_feed", "seq"),
    ],
)
def test_missing_column_raises_before_writing_output(
    spark, folder, output, job, table, column
):
    folder.drop_column(table, column)
    with pytest.raises(MissingColumnsError, match=column):
        job(spark, folder, output)
    assert not Path(output).exists()


def test_report_files_are_sorted_by_key_and_overwrite_previous_output(
    spark, folder, output, many_tasks
):
    for row_count in (500, 300):
        reports.invoice_report(
            spark, folder.replace(invoice_feed=[{}] * row_count), output
        )
    part_files = sorted(Path(output, "report").glob("*.parquet"))
    assert len(part_files) > 1
    seq_values = [
        seq
        for part_file in part_files
        for seq in pq.read_table(part_file)["seq"].to_pylist()
    ]
    assert seq_values == list(range(1, 301))


def test_report_reads_spreadsheets_with_source_headers(spark, tmp_path):
    line = make_job_line(
        7,
        5,
        child_acct_no=41,
        first_issue_date=date(2025, 3, 1),
        period_no=3,
        full_name_lf="Bo",
    )
    account_headers = [
        "Account Number",
        "Complete Name",
        "Company",
        "Strategic End Date",
        "Salesperson",
    ]
    files = {
        "job_feed.xlsx": make_alder_workbook([line]),
        "pub_markets.xlsx": make_alder_workbook([line]),
        "rep_roster.xlsx": workbook(
            {"Agents": [["Agent Names", "System(s)"], ["BO", "Alder"]]}
        ),
        "fiscal_calendar.xlsx": workbook(
            {"P": [["Period ", "Alder Date"], [3, date(2019, 3, 4)]]}
        ),
        "strategic_accounts.csv": make_csv_bytes(
            [account_headers, ["41.0", "", "Alder", "1/1/26", ""]]
        ),
        "strategic.xlsx": workbook(
            {"Orders": [["Order Number", "Company", "Salesperson"]]}
        ),
        "job_agents.csv": make_csv_bytes([["Job #", "MSP Agent"]]),
        "welcome_back.csv": make_csv_bytes(
            [
                ["Order Number", "Company", "Welcome Back End Date"],
                [7, "Alder", "3/2/25"],
            ]
        ),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    columns = (
        "job_number",
        "msp_label",
        "verified_strategic",
        "welcome_back",
        "revenue_date",
    )
    assert_rows(
        reports.job_report(spark, tmp_path),
        [("East7", "MSP", 1, 1, "3/4/25")],
        *columns,
    )


def test_each_workbook_runs_independently_and_overwrites_only_its_report(
    spark, folder, output
):
    desk_line = make_job_line(
        1, 5, section_name="House Death Notices", full_name_lf="Orvack, Tessamy"
    )
    placeholder_line = make_job_line(2, 5, full_name_lf="Assigned, Not")

    def run_report(*workbooks: tuple[int, bytes]):
        folder.replace(
            landed_files=[
                make_landed_file(file_id, "Alder", content)
                for file_id, content in workbooks
            ]
        )
        report_df = reports.job_report_per_workbook(spark, folder, output)
        return report_df.select("file_id", "job_number", "full_name_lf")

    second_file_rows = [(2, "West1", "House, House"), (2, "West2", "House, House")]
    first_run_df = run_report(
        (1, make_alder_workbook([desk_line])),
        (2, make_alder_workbook([desk_line, placeholder_line], "West")),
        (3, make_alder_workbook([desk_line], market=None)),
    )
    assert_rows(first_run_df, [(1, "East1", "Orvack, Tessamy"), *second_file_rows])
    assert_rows(
        spark.read.parquet(f"{output}/quarantine"),
        [(3, "no_sheet")],
        "file_id",
        "status",
    )
    assert_rows(
        run_report((1, make_alder_workbook([make_job_line(1, 0)]))), second_file_rows
    )


def test_dashboard_files_have_source_headers_and_manifest(spark, folder, output):
    notes = [None, 'say "hi",\r\n\\', "", "NA", " 歡迎😀 ", None]
    folder.add(
        job_feed=[make_job_line(7, 5)],
        line_feed=[{"booking_notes": note} for note in notes],
    )
    manifest = reports.publish_dashboard_files(spark, folder, output).collect()
    column_stats = {(row.publisher, row.header): row[1:2] + row[3:] for row in manifest}
    assert len(column_stats) == 23 + 63 + 15
    assert column_stats["Alder", "Job Number"] == (1, 1, 1, 5, "East7", "East7")
    assert column_stats["Alder", "Sum of 'Revenue'"] == (2, 1, 1, None, None, None)
    assert column_stats["Cedar", "booking_notes"] == (44, 6, 3, 19, notes[1], notes[4])
    assert column_stats["Cedar", "Strategic_Flag"] == (63, 6, 6, None, None, None)
    assert column_stats["Dogwood", "Business Unit"] == (2, 0, 0, None, None, None)

    rows = []
    for part_file in sorted(Path(output, "Cedar").glob("*.csv")):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    assert [row["booking_notes"] for row in rows] == [note or "" for note in notes]
