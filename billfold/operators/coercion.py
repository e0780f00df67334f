"""Type coercion for columns stored either as strings or as native types."""

import enum
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from billfold.errors import ColumnTypeMismatchError
from billfold.functions import (
    MONEY,
    MONEY_TOTAL,
    NUMBER_LIMIT,
    ColumnOrName,
    col,
    is_blank,
    parse_day,
    parse_money,
    parse_number,
    parse_time,
    parse_whole,
    to_column,
)
from billfold.operators.columns import require_columns


class ColumnType(enum.Enum):
    """The declared type of a column. Each value is the corresponding Spark SQL type."""

    TEXT = "string"
    WHOLE = "bigint"
    NUMBER = "double"
    MONEY = MONEY
    DAY = "date"
    TIME = "timestamp_ntz"

    @property
    def is_numeric(self) -> bool:
        return self in (ColumnType.WHOLE, ColumnType.NUMBER, ColumnType.MONEY)

    @property
    def is_temporal(self) -> bool:
        return self in (ColumnType.DAY, ColumnType.TIME)

    def parse(self, text: ColumnOrName) -> Column:
        """Parse a string column as this type, returning null for blank or invalid values."""
        return _PARSERS[self](text)

    def is_junk(self, text: ColumnOrName) -> Column:
        """Return whether a string is non-blank but cannot be parsed as this type."""
        return self.parse(text).isNull() & ~is_blank(text)


_PARSERS = {
    ColumnType.TEXT: to_column,
    ColumnType.WHOLE: parse_whole,
    ColumnType.NUMBER: parse_number,
    ColumnType.MONEY: parse_money,
    ColumnType.DAY: parse_day,
    ColumnType.TIME: parse_time,
}
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def _get_stored_type(df: DataFrame, name: str) -> DataType:
    return require_columns(df, [name]).schema[name].dataType


def read_as_text(df: DataFrame, name: str) -> ColumnOrName:
    """Read a column of any type as a string, for use as a key.

    Identifiers stored as doubles are formatted as plain digits, not as ``1.2345678E7``.
    """
    stored_type = _get_stored_type(df, name)
    if isinstance(stored_type, StringType):
        return name
    value = col(name)
    if isinstance(stored_type, FractionalType):
        as_bigint = value.try_cast("bigint")
        return F.when(as_bigint == value, as_bigint.cast("string")).otherwise(
            value.cast("string")
        )
    return value.cast("string")


def read_as(df: DataFrame, name: str, column_type: ColumnType) -> Column:
    """Read a column as ``column_type``. Blank and invalid values become null.

    Values already stored with the target type are accepted without a range check.
    """
    stored_type = _get_stored_type(df, name)
    value = col(name)
    if column_type is ColumnType.MONEY and stored_type.simpleString() in (
        MONEY,
        MONEY_TOTAL,
    ):
        return value
    if column_type is ColumnType.WHOLE and isinstance(stored_type, IntegralType):
        return value.cast(column_type.value)
    if column_type.is_temporal and isinstance(stored_type, TEMPORAL_TYPES):
        return value.cast(column_type.value)
    if column_type.is_numeric and isinstance(stored_type, NumericType):
        is_valid = (value > -NUMBER_LIMIT) & (value < NUMBER_LIMIT)
        if column_type is ColumnType.WHOLE:
            is_valid &= value % 1 == 0
        return F.when(is_valid, value.try_cast(column_type.value))
    return column_type.parse(read_as_text(df, name))


def coerce_lenient(df: DataFrame, column_types: Mapping[str, ColumnType]) -> DataFrame:
    """Cast to the declared types, nulling invalid values instead of dropping rows or failing."""
    require_columns(df, column_types)
    return df.withColumns(
        {
            name: read_as(df, name, column_type)
            for name, column_type in column_types.items()
        }
    )


def coerce_preserving_invalid(
    df: DataFrame, column_types: Mapping[str, ColumnType], prefix: str
) -> DataFrame:
    """Apply ``coerce_lenient``, keeping each invalid value's raw text in ``<prefix><column>``."""
    raw_columns = {
        prefix + name: to_column(read_as_text(df, name)) for name in column_types
    }
    invalid_values = {
        raw_name: F.when(col(name).isNull() & ~is_blank(raw_name), col(raw_name))
        for name, raw_name in zip(column_types, raw_columns)
    }
    return coerce_lenient(df.withColumns(raw_columns), column_types).withColumns(
        invalid_values
    )


def coerce_strict(
    df: DataFrame, column_types: Mapping[str, ColumnType], table: str = "the table"
) -> DataFrame:
    """Cast to the declared types, raising on invalid values with one example per column.

    Blank values become null. Validation runs as a separate pass, so it also covers columns that
    are unused downstream. Materialise ``df`` first if it is expensive to compute.
    """
    checked_df = coerce_preserving_invalid(df, column_types, "_junk_")
    examples = checked_df.agg(
        *[F.min(col(f"_junk_{name}")) for name in column_types]
    ).first()
    mismatches = {
        name: f"declared {column_type.name.lower()}, holds {example}"
        for (name, column_type), example in zip(column_types.items(), examples)
        if example is not None
    }
    if mismatches:
        raise ColumnTypeMismatchError(table, mismatches)
    return coerce_lenient(df, column_types)


def require_numeric_types(
    df: DataFrame, column_types: Mapping[str, ColumnType], table: str
) -> DataFrame:
    """Return ``df``, or raise an error listing every numeric column not stored as declared."""
    mismatches = {}
    for name, column_type in column_types.items():
        stored_type = _get_stored_type(df, name)
        expected_type = IntegralType if column_type is ColumnType.WHOLE else NumericType
        if column_type.is_numeric and not isinstance(stored_type, expected_type):
            mismatches[name] = (
                f"declared {column_type.name.lower()}, stored as {stored_type.simpleString()}"
            )
    if mismatches:
        raise ColumnTypeMismatchError(table, mismatches)
    return df
