"""Cast a feed to its declared types and record the values that fail to cast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions import SEQ, col
from billfold.operators.coercion import coerce_preserving_invalid
from billfold.sources.inputs import Inputs
from billfold.sources.schemas import JOB_FEED
from billfold.storage.publish import resolve_output_folder, publish_table


def typed_job_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast Alder's feed to its declared types and report the invalid values that became null.

    Writes the typed table ``lines``, where ``junk_columns`` lists the columns that failed to cast,
    and the table ``junk_cells`` with the raw text of each invalid value.
    """
    feed = Inputs(spark, input_dir).raw(JOB_FEED).select(SEQ, *JOB_FEED.columns)
    typed_feed = coerce_preserving_invalid(feed, JOB_FEED.kinds, "junk_")
    folder = resolve_output_folder(spark, output_dir)

    invalid_values = {name: col(f"junk_{name}") for name in JOB_FEED.kinds}
    cells = typed_feed.withColumns(invalid_values).unpivot(
        SEQ, list(invalid_values), "column_name", "raw_text"
    )
    publish_table(cells.filter(col("raw_text").isNotNull()), f"{folder}/junk_cells")

    invalid_columns = F.concat_ws(
        ",", *[F.when(text.isNotNull(), name) for name, text in invalid_values.items()]
    )
    lines = typed_feed.select(
        *feed.columns, F.nullif(invalid_columns, F.lit("")).alias("junk_columns")
    )
    return publish_table(lines, f"{folder}/lines")
