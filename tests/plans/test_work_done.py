"""Check each job's feed scans and shuffles when reference lists are too large to broadcast."""

import re

import pytest

from billfold.operators.sizing import BROADCAST_LIMIT
from billfold.plans import audits, reports
from tests.support.plans import recorded_plans, count_table_scans


@pytest.fixture(autouse=True)
def large_lists(no_broadcast, configure):
    """Lower the broadcast limit so that only the fixed-size market list and calendar qualify."""
    configure(BROADCAST_LIMIT, 3000)
    configure("spark.sql.maxMetadataStringLength", 1000)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (reports.job_report, "job_feed"),
        (reports.job_strategic_flags, "job_feed"),
        (audits.credit_matching, "order_feed"),
    ],
)
def test_feed_is_scanned_once(spark, sample_dir, job, feed):
    with recorded_plans() as plans:
        job(spark, sample_dir).collect()
    assert count_table_scans(feed, plans) == 1
    assert any("SortMergeJoin" in plan for plan in plans)


def test_dashboard_manifest_is_built_from_single_csv_scan(spark, folder, output):
    folder.add(invoice_feed=[{"business_unit": "Print"}, {"business_unit": "Web"}])
    with recorded_plans() as plans:
        manifest_df = reports.publish_dashboard_files(
            spark, folder, output, publishers=["Dogwood"]
        )
        assert (
            "Dogwood",
            2,
            "Business Unit",
            2,
            2,
            8,
            "Print",
            "Web",
        ) in manifest_df.collect()
    (scan_format,) = re.findall(r"FileScan (\w+) .*Business Unit", "\n".join(plans))
    assert scan_format == "csv"


def test_workbooks_are_decoded_once_without_shuffling_bytes(spark, folder, configure):
    configure(BROADCAST_LIMIT, -1)
    with recorded_plans() as plans:
        reports.job_report_per_workbook(spark, folder)
        reports.invoice_report(spark, folder, from_files=True)
    decode_plans = [plan for plan in plans if "MapInArrow" in plan]
    assert len(decode_plans) == 2 and not any(
        "Exchange" in plan for plan in decode_plans
    )
