"""Profile exports that have no declared schema yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.errors import MissingInputError
from billfold.functions import col
from billfold.operators.profiling import infer_column_types
from billfold.sources.inputs import Inputs
from billfold.sources.landing import read_landing_folder
from billfold.sources.sheets import decode_all_sheets
from billfold.storage.files import exists
from billfold.storage.publish import resolve_output_folder, publish_table
from billfold.storage.scratch import materialize

_SHEET_KEY = ["file_id", "sheet_no"]


def profile_landed_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every sheet and header of every file, and infer each column's type.

    The input is a folder with landed files, or any folder of CSV files and workbooks. The stored
    table ``profile`` also includes the file names. Unreadable files are excluded from it and
    listed with the reason in ``unreadable``.
    """
    folder = resolve_output_folder(spark, output_dir)
    sheet_rows = materialize(
        decode_all_sheets(_read_landed_files(Inputs(spark, input_dir))), "sheets"
    )
    unreadable_files = publish_table(
        sheet_rows.filter(col("problem").isNotNull()).select(
            "file_id", "file_name", "detail"
        ),
        f"{folder}/unreadable",
    )

    headers = sheet_rows.select(
        *_SHEET_KEY,
        "file_name",
        "sheet_name",
        F.posexplode("headers").alias("place", "header"),
    )
    cells_with_date_flags = F.arrays_zip(
        "cells", F.coalesce("dated", F.array(F.lit(False))).alias("dated")
    )
    cells = sheet_rows.select(
        *_SHEET_KEY, F.posexplode(cells_with_date_flags).alias("place", "marked")
    )
    cells = cells.select(
        *_SHEET_KEY, "place", F.col("marked.cells").alias("cell"), "marked.dated"
    )
    column_profiles = (
        headers.filter(col("header") != "")
        .join(unreadable_files, "file_id", "left_anti")
        .join(
            infer_column_types(cells, [*_SHEET_KEY, "place"]),
            [*_SHEET_KEY, "place"],
            "left",
        )
        .fillna({"row_count": 0, "missing_count": 0, "inferred_type": "float"})
        .select(
            *_SHEET_KEY,
            "sheet_name",
            (col("place") + 1).alias("ordinal"),
            "header",
            "row_count",
            "missing_count",
            "inferred_type",
            "file_name",
        )
    )
    return publish_table(column_profiles, f"{folder}/profile").drop("file_name")


def _read_landed_files(inputs: Inputs) -> DataFrame:
    try:
        return inputs.landed_files()
    except MissingInputError:
        if not exists(inputs.spark, inputs.folder):
            raise
        return read_landing_folder(inputs.spark, inputs.folder)
