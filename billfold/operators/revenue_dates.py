"""Assign the date on which a report books revenue."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import (
    SEQ,
    id_key,
    month_start,
    move_to_year,
    short_date,
    to_column,
)
from billfold.operators.coercion import ColumnType, read_as
from billfold.operators.columns import (
    find_column_by_alias,
    find_column_containing,
    require_columns,
    strip_headers,
)
from billfold.operators.joins import join_lookup_by_key
from billfold.operators.lists import normalised_key, last_entry_value, build_lookup

# Accepted names for the fiscal calendar's period column, in order of preference.
PERIOD_ALIASES = ("period_num", "Period #", "Period", "Period#", "Period Num")

_CALENDAR_LABEL = "the fiscal calendar"


def get_publisher_calendar(
    calendar: DataFrame, publisher: str, period_aliases: Sequence[str] = PERIOD_ALIASES
) -> DataFrame:
    """Return a publisher's valid calendar rows as ``seq``, ``period`` (an ID key) and ``day``.

    The shared calendar has date columns for all publishers. The first column whose name contains
    ``publisher`` is used.
    """
    calendar = require_columns(strip_headers(calendar), [SEQ], _CALENDAR_LABEL)
    period = normalised_key(
        calendar,
        find_column_by_alias(calendar, period_aliases, _CALENDAR_LABEL),
        id_key,
    )
    day = read_as(
        calendar,
        find_column_containing(calendar, publisher, _CALENDAR_LABEL),
        ColumnType.DAY,
    )
    return calendar.select(SEQ, period.alias("period"), day.alias("day")).dropna()


def date_by_calendar(
    rows: DataFrame,
    calendar: DataFrame,
    period: str,
    as_of: datetime.date,
    output: str = "revenue_date",
) -> DataFrame:
    """Assign each row the date of its period's last calendar entry, or null if there is none.

    ``calendar`` comes from ``get_publisher_calendar``. Calendars are reused from year to year, so
    the date's year is replaced with that of ``as_of``.
    """
    formatted_date = short_date(move_to_year(last_entry_value("day"), as_of))
    date_lookup = build_lookup(
        calendar, "period", to_column, **{output: formatted_date}
    )
    return join_lookup_by_key(
        rows.drop(output), normalised_key(rows, period, id_key), date_lookup
    )


def assign_month_start(
    rows: DataFrame, as_of: datetime.date, output: str = "revenue_date"
) -> DataFrame:
    """Set ``output`` to the first day of the month of ``as_of`` for every row."""
    return rows.withColumn(output, short_date(month_start(F.lit(as_of))))
