"""Build lookup tables with one row per key from manually maintained lists.

The order of the steps matters: filter the list to the relevant entries and drop invalid rows
before deduplicating by key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from billfold.functions import (
    SEQ,
    ColumnOrName,
    col,
    id_key,
    mentions,
    text_key,
    to_column,
)
from billfold.operators.coercion import ColumnType, coerce_lenient, read_as_text
from billfold.operators.joins import KEY

KeyFunction = Callable[[ColumnOrName], Column]


def filter_by_publisher(entries: DataFrame, column: str, publisher: str) -> DataFrame:
    """Keep entries whose free-text ``column`` mentions ``publisher``, possibly among others."""
    return entries.filter(mentions(read_as_text(entries, column), publisher))


def explode_by_publisher(
    entries: DataFrame, column: str, publishers: Sequence[str]
) -> DataFrame:
    """Explode each entry into one row per matching publisher, adding a ``publisher`` column."""
    text = read_as_text(entries, column)
    matches = F.array(*[F.when(mentions(text, name), name) for name in publishers])
    return entries.withColumn("publisher", F.explode(matches)).filter(
        col("publisher").isNotNull()
    )


def filter_valid_dates(
    entries: DataFrame, column: str, column_type: ColumnType = ColumnType.TIME
) -> DataFrame:
    """Cast ``column`` to a timestamp or date, dropping entries where it is missing or invalid."""
    return coerce_lenient(entries, {column: column_type}).filter(
        col(column).isNotNull()
    )


def normalised_key(df: DataFrame, column: str, normalise: KeyFunction) -> Column:
    """Build a join key by applying ``normalise`` to a column of any type."""
    text = read_as_text(df, column)
    if normalise in (text_key, id_key) and isinstance(
        df.schema[column].dataType, NumericType
    ):
        # A numeric column read as text has no whitespace or trailing ".0" to strip.
        return F.lower(text)
    return normalise(text)


def first_entry_value(value: ColumnOrName) -> Column:
    """Return the value from each key's first entry, even if it is null."""
    return F.min_by(to_column(value), col(SEQ))


def last_entry_value(value: ColumnOrName) -> Column:
    """Return the value from each key's last entry, even if it is null."""
    return F.max_by(to_column(value), col(SEQ))


def build_lookup(
    entries: DataFrame, column: str, normalise: KeyFunction, /, **aggregates: Column
) -> DataFrame:
    """Build a lookup with one row per non-null key of ``column`` and the named ``aggregates``."""
    grouped = entries.groupBy(normalised_key(entries, column, normalise).alias(KEY))
    lookup = grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return lookup.filter(col(KEY).isNotNull())


def select_distinct_keys(
    entries: DataFrame, column: str, normalise: KeyFunction
) -> DataFrame:
    """Select the distinct normalised keys of ``column``, for semi and anti joins."""
    return entries.select(
        normalised_key(entries, column, normalise).alias(KEY)
    ).distinct()
