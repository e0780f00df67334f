"""Export reports for the dashboard tool, which expects the original column headers."""

import datetime
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from billfold.operators.columns import union_by_name
from billfold.plans.reports.jobs import attribute_jobs, build_job_rollup
from billfold.plans.reports.lines import decide_lines
from billfold.plans.reports.orders import attributed_orders
from billfold.plans.reports.publishing import deliver_report
from billfold.publishers import (
    ALDER,
    BIRCH,
    CEDAR,
    CLOSE_DATE,
    DOGWOOD,
    Publisher,
    get_publishers_by_name,
)
from billfold.sources.inputs import Inputs
from billfold.sources.lists import Lists
from billfold.storage.publish import resolve_output_folder


def publish_dashboard_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime.date = CLOSE_DATE,
    publishers: Sequence[str] = (ALDER.name, CEDAR.name, DOGWOOD.name),
) -> DataFrame:
    """Write each publisher's report as key-sorted CSV files with headers and return a manifest.

    The files overwrite those in ``<publisher>``. Nothing is written unless all reports can be
    built. The manifest profiles each column of the files as read back: its ``filled_cells`` and,
    for text columns, the total length and the first and last values.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    selected_publishers = get_publishers_by_name(publishers)
    reports = _run_concurrently(
        spark,
        selected_publishers,
        lambda publisher: _report_rows(inputs, publisher, as_of),
    )

    def export_report(publisher: Publisher) -> DataFrame:
        return deliver_report(
            reports[publisher.name], publisher, f"{folder}/{publisher.name}"
        )

    return union_by_name(
        _run_concurrently(spark, selected_publishers, export_report).values()
    )


def _run_concurrently(
    spark: SparkSession,
    publishers: Sequence[Publisher],
    func: Callable[[Publisher], DataFrame],
) -> dict[str, DataFrame]:
    """Run ``func`` for all publishers concurrently so straggler tasks do not leave cores idle."""
    thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(publishers)) as pool:
        futures = [
            pool.submit(copy_context().run, thread_target(func), publisher)
            for publisher in publishers
        ]
    return {
        publisher.name: future.result()
        for publisher, future in zip(publishers, futures)
    }


def _report_rows(
    inputs: Inputs, publisher: Publisher, as_of: datetime.date
) -> DataFrame:
    lists = Lists(inputs, publisher.name)
    lists.require_usable(*publisher.essential_lists)
    if publisher is ALDER:
        return attribute_jobs(build_job_rollup(inputs), lists, as_of)
    if publisher is BIRCH:
        return attributed_orders(inputs, as_of)
    if publisher is CEDAR:
        return decide_lines(inputs.raw(CEDAR.feed), lists)
    return inputs.typed(DOGWOOD.feed)
