"""Validate landed files and load them into tables.

Rejected files stay in the landing folder. Each is recorded, with its rejection reason, in the
``quarantine`` table of the output folder.
"""

from pyspark.sql import DataFrame, SparkSession

from billfold.functions import col
from billfold.publishers import ALDER, BIRCH, CEDAR, DOGWOOD, Publisher
from billfold.sources.inputs import Inputs
from billfold.sources.landing import (
    LoadResult,
    deliveries,
    deduplicate_deliveries,
    validate_files,
    load_files,
)
from billfold.storage.keyed_table import KeyedTable
from billfold.storage.publish import resolve_output_folder, publish_table, replace_slice
from billfold.storage.scratch import materialize


def landed_file_check(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate every landed export before anything is loaded.

    A file must be readable and have its publisher's sheet and headers. Birch and Dogwood files
    must also have valid numeric values. The ``verdicts`` table includes the rejection reasons.
    """
    validation_results = validate_files(Inputs(spark, input_dir).landed_files())
    published = publish_table(
        validation_results, f"{resolve_output_folder(spark, output_dir)}/verdicts"
    )
    return published.select(
        "file_id", "publisher", "status", "missing_columns", "data_rows"
    )


def ingest_job_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all Alder workbooks into the typed table ``lines``; invalid values become null."""
    return _reload_feed(spark, input_dir, output_dir, ALDER)


def ingest_order_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load Birch workbooks into the typed table ``lines``; reject any with an invalid number."""
    return _reload_feed(spark, input_dir, output_dir, BIRCH)


def ingest_line_exports(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all Cedar CSV exports into the typed table ``lines``; invalid numbers become null."""
    return _reload_feed(spark, input_dir, output_dir, CEDAR)


def ingest_invoice_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new Dogwood workbooks to the typed table ``lines``, skipping duplicate files.

    Each run that finds new files writes one partition of ``lines`` and then records the files in
    ``register``. If a run fails in between, the retry overwrites the same partition, so the load
    is idempotent. New content under a previously used file name counts as a new file.
    """
    folder = resolve_output_folder(spark, output_dir)
    file_registry = KeyedTable(spark, f"{folder}/register", ["file_id"])
    files = Inputs(spark, input_dir).landed_files(DOGWOOD.name)
    new_deliveries = deliveries(files)
    if file_registry.exists:
        new_deliveries = new_deliveries.join(
            file_registry.read(), "file_id", "left_anti"
        )
    new_deliveries = materialize(new_deliveries, "arrivals")
    if not (file_registry.exists and new_deliveries.isEmpty()):
        _append_new_files(files, new_deliveries, DOGWOOD, file_registry, folder)
    lines = spark.read.parquet(f"{folder}/lines")
    return lines.filter(col("load") < file_registry.next_version).drop("load")


def _append_new_files(
    files: DataFrame,
    new_deliveries: DataFrame,
    publisher: Publisher,
    file_registry: KeyedTable,
    folder: str,
) -> None:
    unique_deliveries = deduplicate_deliveries(new_deliveries)
    if file_registry.exists:
        known_digests = file_registry.read().select("digest").distinct()
        unique_deliveries = unique_deliveries.join(known_digests, "digest", "left_anti")
    load_result = load_files(files, publisher, only=unique_deliveries)
    replace_slice(
        load_result.rejected, f"{folder}/quarantine", "load", file_registry.next_version
    )
    replace_slice(
        _select_typed_lines(load_result, publisher),
        f"{folder}/lines",
        "load",
        file_registry.next_version,
    )
    file_registry.upsert(new_deliveries)


def _reload_feed(
    spark: SparkSession, input_dir: str, output_dir: str | None, publisher: Publisher
) -> DataFrame:
    load_result = load_files(
        Inputs(spark, input_dir).landed_files(publisher.name), publisher
    )
    folder = resolve_output_folder(spark, output_dir)
    publish_table(load_result.rejected, f"{folder}/quarantine")
    return publish_table(_select_typed_lines(load_result, publisher), f"{folder}/lines")


def _select_typed_lines(load_result: LoadResult, publisher: Publisher) -> DataFrame:
    return publisher.feed.typed(load_result.lines).select(
        "file_id", "row_no", *publisher.feed.columns
    )
