"""Boolean flag conversions for feeds, reference lists and reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.base import column_function
from billfold.functions.keys import lower_key
from billfold.functions.text import stripped_or_null


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


@column_function
def mark(text: Column) -> Column:
    """Trim and uppercase a manually entered flag, returning null if it is blank or ``NAN``."""
    return F.nullif(F.upper(stripped_or_null(text)), F.lit("NAN"))


@column_function
def yes_no(text: Column) -> Column:
    """Map ``1`` or ``true`` (any case) to ``Y``; all else, including null and ``Y``, to ``N``."""
    return F.when(lower_key(text).isin("1", "true"), "Y").otherwise("N")
