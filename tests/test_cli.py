import re
from datetime import date

from billfold import cli
from billfold.sources.schemas import INVOICE_FEED, JOB_FEED
from tests.support.files import make_csv_bytes, sheet, workbook


def test_parser_lists_all_jobs_and_parses_job_options():
    parser = cli.build_parser()
    assert all(
        job.__name__ in parser.format_help()
        for job in [*cli.BATCH_JOBS, *cli.STREAM_JOBS]
    )
    command = "month_end_close --input in --as-of 2026-01-31 --publishers Alder Birch --from-files"
    args = parser.parse_args(command.split())
    assert args.as_of == date(2026, 1, 31)
    assert args.publishers == ["Alder", "Birch"] and args.from_files


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert cli.main(["invoice_report", "--input", str(tmp_path)]) == 1
    assert "holds no invoice_feed" in capsys.readouterr().err


def test_stream_file_intake_ingests_landing_folder(spark, tmp_path, output, capsys):
    (tmp_path / "landing" / "Alder").mkdir(parents=True)
    (tmp_path / "landing" / "Alder" / "may.csv").write_bytes(
        make_csv_bytes(sheet(JOB_FEED, []))
    )
    path_args = ["--input", str(tmp_path), "--output", output]
    assert cli.main(["stream_file_intake", *path_args, "--batch-bytes", "1000"]) == 0
    stdout = capsys.readouterr().out
    assert "may.csv" in stdout and "accepted" in stdout


def test_rejects_invalid_value_in_column_excluded_from_report(spark, tmp_path, capsys):
    rows = sheet(INVOICE_FEED, [{"parent_acct_no": "n/k", "revenue": 1}])
    (tmp_path / "invoice_feed.xlsx").write_bytes(workbook({"Export": rows}))
    assert cli.main(["invoice_report", "--input", str(tmp_path)]) == 1
    assert "parent_acct_no (declared number, holds n/k)" in capsys.readouterr().err


def test_profiles_arbitrary_export_folder(spark, tmp_path, capsys):
    (tmp_path / "new.csv").write_bytes(make_csv_bytes([["Column Inches"], ["1.5"]]))
    assert cli.main(["profile_landed_files", "--input", str(tmp_path)]) == 0
    assert re.search(r"Column Inches.*float", capsys.readouterr().out)
