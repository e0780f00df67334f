"""Parsing and formatting for the date formats that publishers use.

Supported formats are ``yyyy-MM-dd``, ``M/d/yyyy`` and ``M/d/yy`` (read as 20yy), optionally
followed by ``H:mm`` or ``H:mm:ss``, with no time zone. Other text and invalid dates parse to null.
Each value is parsed independently, so a column may mix formats.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.base import ColumnOrName, column_function, to_column
from billfold.functions.text import PADDING, replace_text

_YEAR = r"(?!0000)\d{4}"
_DAY = rf"\d\d?/\d\d?/(?:{_YEAR}|\d\d)|{_YEAR}-\d\d-\d\d"
_TIME_OF_DAY = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_PLAIN_TIME = rf"\A(?:{_DAY})(?: {_TIME_OF_DAY})?\z"
_PADDED_TIME = rf"\A{PADDING}({_DAY})(?: {_TIME_OF_DAY})?{PADDING}\z"
_DAY_FORMATS = "[yyyy-MM-dd][M/d/yyyy][M/d/yy]"


def _to_iso_date(text: Column) -> Column:
    """Reorder an unpadded date as year-month-day; casting is much faster than a date formatter."""
    date_part = F.substring_index(text, " ", 1)
    year = F.lpad(F.substring_index(date_part, "/", -1), 4, "20")
    month_and_day = replace_text(F.substring_index(text, "/", 2), "/", "-")
    return F.when(text.contains("/"), F.concat_ws("-", year, month_and_day)).otherwise(
        date_part
    )


@column_function
def parse_day(text: Column) -> Column:
    """Parse a string as a date, dropping any time component."""
    fallback = F.try_to_timestamp(
        F.regexp_extract(text, _PADDED_TIME, 1), F.lit(_DAY_FORMATS)
    )
    fast_path = F.when(text.rlike(_PLAIN_TIME), _to_iso_date(text).try_cast("date"))
    return fast_path.when(text.rlike(_PADDED_TIME), fallback.cast("date"))


@column_function
def parse_time(text: Column) -> Column:
    """Parse a string as a timestamp without time zone."""
    time_part = F.substring_index(
        F.concat(F.regexp_extract(text, _TIME_OF_DAY, 0), F.lit(":00")), ":", 3
    )
    since_midnight = F.when(
        text.contains(":"), time_part.try_cast("interval hour to second")
    )
    midnight = parse_day(text).cast("timestamp_ntz")
    return midnight + since_midnight.otherwise(
        F.expr("INTERVAL '0:00:00' HOUR TO SECOND")
    )


@column_function
def month_start(day: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def months_apart(end_date: ColumnOrName, start_date: ColumnOrName) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return F.months_between(month_start(end_date), month_start(start_date)).cast("int")


def move_to_year(day: ColumnOrName, as_of: datetime.date) -> Column:
    """Shift a date to the year of ``as_of``. 29 February becomes the 28th in non-leap years."""
    day = to_column(day)
    return F.add_months(day, 12 * (as_of.year - F.year(day)))


@column_function
def short_date(day: Column) -> Column:
    """Format a date for reports, e.g. ``3/4/25``."""
    return F.date_format(day, "M/d/yy")
