"""Load the manually maintained reference lists from their source spreadsheets."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import SEQ, col
from billfold.operators.columns import find_column_by_alias, union_by_name
from billfold.operators.revenue_dates import PERIOD_ALIASES
from billfold.sources.inputs import Inputs
from billfold.sources.schemas import FISCAL_CALENDAR, REPORT_LISTS, Table
from billfold.storage.publish import resolve_output_folder, publish_table


def ingest_list_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the nine reference lists from CSV files and workbooks into tables for the reports.

    Choose each list's file and sheet with ``--file``, ``--sheet`` and ``--tab``, or from Python
    with ``InputFiles``. Each is written to ``<list>.parquet`` with its column names, raw values
    and ``seq`` in file order. Fails before writing, naming any missing file, sheet or required
    column, or a record longer than its header. Returns one row per non-null stored cell.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)

    def publish_list(table: Table) -> DataFrame:
        return _unpivot_cells(
            publish_table(inputs.raw(table), f"{folder}/{table.name}.parquet"), table
        )

    thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(REPORT_LISTS)) as pool:
        for read_future in [
            pool.submit(thread_target(inputs.raw), table) for table in REPORT_LISTS
        ]:
            read_future.result()
        find_column_by_alias(
            inputs.raw(FISCAL_CALENDAR), PERIOD_ALIASES, FISCAL_CALENDAR.name
        )
        write_futures = [
            pool.submit(thread_target(publish_list), table) for table in REPORT_LISTS
        ]
        return union_by_name(future.result() for future in write_futures)


def _unpivot_cells(df: DataFrame, table: Table) -> DataFrame:
    cells = df.unpivot(SEQ, None, "column_name", "cell_text").dropna(subset="cell_text")
    list_name = F.lit(table.name).alias("list_name")
    return cells.select(list_name, col(SEQ).alias("row_no"), "column_name", "cell_text")
