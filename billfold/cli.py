"""CLI entry point: ``python -m billfold <job> --input <folder> [--output <folder>] [options]``.

Each job's options are generated from its function signature, which keeps the two in sync.
"""

import argparse
import datetime
import functools
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from billfold import streaming
from billfold.errors import CloseFailedError, InputError
from billfold.plans import (
    analytics,
    audits,
    estimates,
    identity,
    incremental,
    intake,
    models,
    reports,
)
from billfold.publishers import BIRCH, CEDAR, DOGWOOD
from billfold.session import build_session
from billfold.sources.inputs import InputFiles, Inputs
from billfold.sources.landing import watch_landing_folder
from billfold.sources.lists import Lists
from billfold.storage.publish import publish_table

_JOB_PACKAGES = (
    reports,
    intake,
    audits,
    analytics,
    incremental,
    identity,
    estimates,
    models,
)
BATCH_JOBS = [
    getattr(package, name) for package in _JOB_PACKAGES for name in package.__all__
]

# Maps each streaming job to its publisher. File intake has none; it watches the landing folder.
STREAM_JOBS = {
    streaming.stream_order_revenue: BIRCH,
    streaming.stream_distinct_lines: BIRCH,
    streaming.stream_owner_revenue: CEDAR,
    streaming.stream_conflict_watch: CEDAR,
    streaming.stream_weekly_revenue: DOGWOOD,
    streaming.stream_file_intake: None,
}

_DATE_OPTION = {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTION_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    str | None: {},
    Sequence[str]: {"nargs": "+"},
    datetime.date: _DATE_OPTION,
    datetime.date | None: _DATE_OPTION,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "billfold", description="Advertising revenue jobs on Spark."
    )
    # The date defaults to today. Roll-forward is opt-in so that no export is lost by accident.
    defaults = {"as_of": datetime.date.today(), "roll_forward": False}
    subparsers = parser.add_subparsers(title="jobs", metavar="job", required=True)
    for job in [*BATCH_JOBS, *STREAM_JOBS]:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, help="the folder of feeds and lists"
        )
        subparser.add_argument(
            "--output",
            required=job in STREAM_JOBS,
            help="the folder that results are kept in",
        )
        subparser.add_argument(
            "--show", type=int, default=5, help="rows to print (default: 5)"
        )
        _add_file_options(subparser)
        if job in STREAM_JOBS:
            subparser.add_argument(
                "--batch-bytes", type=int, help="the most input for one batch"
            )
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.name != "output_dir"
                and parameter.annotation in _OPTION_BY_TYPE
            ):
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=defaults.get(parameter.name, parameter.default),
                    help="(default: %(default)s)",
                    **_OPTION_BY_TYPE[parameter.annotation],
                )
    return parser


def _add_file_options(parser: argparse.ArgumentParser) -> None:
    def parse_table_option(text: str) -> tuple[str, str]:
        table, value = text.split("=", 1)
        return table, value

    def parse_tab_option(text: str) -> tuple[str, int]:
        table, number = parse_table_option(text)
        return table, int(number) - 1

    add = functools.partial(
        parser.add_argument, action="append", default=[], type=parse_table_option
    )
    add(
        "--file", dest="files", metavar="TABLE=PATH", help="the file that holds a table"
    )
    add(
        "--sheet",
        dest="sheets",
        metavar="TABLE=NAME",
        help="a table's workbook sheet, by name",
    )
    add(
        "--tab",
        dest="sheets",
        metavar="TABLE=N",
        type=parse_tab_option,
        help="or by place, from 1",
    )
    parser.add_argument(
        "--split-csv",
        action="store_true",
        help="read each CSV feed with many tasks; no cell may hold a line break",
    )


def run_batch(
    spark: SparkSession,
    job: Callable,
    input_dir: str,
    output_dir: str | None,
    **options: object,
) -> DataFrame:
    """Run a batch job, publishing to ``<output>/<job>`` unless the job writes its own output."""
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    result_df = job(spark, input_dir, **options)
    return (
        publish_table(result_df, f"{output_dir}/{job.__name__}")
        if output_dir
        else result_df
    )


def run_stream(
    spark: SparkSession,
    job: Callable,
    input_dir: str,
    output_dir: str,
    batch_bytes: int | None = None,
    **options: object,
) -> DataFrame:
    """Run a streaming job on files arriving in its feed's folder, or in ``landing``."""
    publisher = STREAM_JOBS[job]
    folder = os.fspath(input_dir)
    read_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    if publisher:
        feed = publisher.feed
        stream_df = streaming.watch_feed(
            spark, f"{folder}/{feed.name}.parquet", feed, **read_options
        )
    else:
        stream_df = watch_landing_folder(spark, f"{folder}/landing", **read_options)
    if "lists" in inspect.signature(job).parameters:
        options["lists"] = Lists(Inputs(spark, input_dir), publisher.name)
    return job(stream_df, output_dir=output_dir, **options).finish()


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. Return exit code 1 on invalid input or a failed close."""
    options = vars(build_parser().parse_args(argv))
    job, output_dir, show_rows = map(options.pop, ("job", "output", "show"))
    folder, files, sheets, split_csv = map(
        options.pop, ("input", "files", "sheets", "split_csv")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("billfold").setLevel(logging.INFO)
    run_job = run_stream if job in STREAM_JOBS else run_batch
    try:
        input_dir = InputFiles(folder, dict(files), dict(sheets), split_csv)
        result_df = run_job(build_session(), job, input_dir, output_dir, **options)
    except (InputError, CloseFailedError) as error:
        print(f"{job.__name__}: {error}", file=sys.stderr)
        return 1
    if show_rows:
        result_df.show(show_rows)
    return 0
