"""Dogwood's report: typed invoice lines in the report's column layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.plans.reports.publishing import feed_lines, publish_report
from billfold.publishers import DOGWOOD
from billfold.sources.inputs import Inputs
from billfold.storage.publish import resolve_output_folder


def invoice_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Publish Dogwood's report: every invoice line with its declared types, in file order.

    Reads the feed table, or the deduplicated landed workbooks if ``from_files`` is set.
    Fails before writing if the input is missing or a numeric column is mistyped.
    """
    inputs = Inputs(spark, input_dir)
    folder = resolve_output_folder(spark, output_dir)
    lines = feed_lines(inputs, DOGWOOD, folder, from_files, skip_resent=True)
    return publish_report(
        DOGWOOD.feed.typed(lines), DOGWOOD, folder, {"lines": F.count("*")}
    )
