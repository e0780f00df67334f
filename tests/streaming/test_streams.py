"""Tests for streaming job recovery after stopping between file arrivals and mid-batch."""

import hashlib
import itertools
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from billfold import streaming
from billfold.sources.schemas import ORDER_FEED
from tests.support.files import sheet
from tests.support.frames import assert_rows
from tests.support.stops import stopped_at
from tests.support.tables import APRIL, account, make_arrow_table


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(inbox):
    file_counter = itertools.count()

    def write_file(table_name: str, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(table_name, list(rows)),
            f"{inbox}/{next(file_counter)}.parquet",
        )

    return write_file


def test_deduplicates_lines_across_batches_and_restarts(spark, inbox, deliver, output):
    def run_stream():
        lines_df = streaming.watch_feed(spark, inbox, ORDER_FEED, maxFilesPerTrigger=1)
        return streaming.stream_distinct_lines(lines_df, output).finish()

    deliver("order_feed", {"pat": "a"}, {"pat": "a"}, {})
    deliver(
        "order_feed", {"pat": "a", "export_date": APRIL}, {"pat": "A"}, {"pat": ""}, {}
    )
    with stopped_at(streaming.intake, "replace_slice", after_it_ran=True):
        run_stream()
    assert_rows(run_stream(), [("a",), ("A",), ("",), (None,)], "pat")
