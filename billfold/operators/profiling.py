"""Column profiling and type inference in a single full scan of a table."""

import enum
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from billfold.functions import (
    NULL_WORDS,
    SEQ,
    col,
    is_blank,
    lower_key,
    parse_number,
    quoted,
)
from billfold.functions.base import column_function
from billfold.operators.coercion import TEMPORAL_TYPES, ColumnType
from billfold.operators.columns import create_literal_table, union_by_name


class _CellFormat(enum.IntEnum):
    """A cell's format. Values are bit flags, so a column's formats combine with ``bit_or``."""

    MISSING = 0
    INTEGER = 1
    DECIMAL = 2
    BOOLEAN = 4
    TEXT = 8
    DATE = 16


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of the given tables and report its ``inferred_type``.

    The type is the dtype to pass to a spreadsheet loader: ``int``, ``float``, ``bool``,
    ``datetime`` or ``str``. ``int`` and ``bool`` are not nullable, so integer columns with missing
    values are ``float``. Dates stored as text are ``str``, as is a column with any invalid value.
    """
    fields, cell_dfs = [], []
    for name, df in tables.items():
        text_exprs = ", ".join(map(_to_text_sql, df.schema))
        exploded_df = df.selectExpr(f"posexplode(array({text_exprs})) AS (place, cell)")
        cell_dfs.append(
            exploded_df.select(
                col("place") + len(fields), _classify_cell_format("cell")
            ).toDF("id", "form")
        )
        fields += [(name, ordinal, field) for ordinal, field in enumerate(df.schema, 1)]
    metadata_df = create_literal_table(
        cell_dfs[0].sparkSession,
        id=range(len(fields)),
        table_name=[name for name, _, _ in fields],
        column_name=[field.name for _, _, field in fields],
        ordinal=[ordinal for _, ordinal, _ in fields],
        is_temporal=[
            isinstance(field.dataType, TEMPORAL_TYPES) for _, _, field in fields
        ],
    )
    inferred_type = (
        _infer_primitive_type().when(col("is_temporal"), "datetime").otherwise("str")
    )
    profile_df = metadata_df.join(
        _count_cell_formats(union_by_name(cell_dfs), ["id"]), "id", "left"
    ).fillna(0)
    return profile_df.select(
        "table_name",
        "column_name",
        col("ordinal").cast("int"),
        "row_count",
        "missing_count",
        inferred_type.alias("inferred_type"),
    )


def infer_column_types(cells: DataFrame, column_keys: Sequence[str]) -> DataFrame:
    """Infer spreadsheet column types as in ``profile_tables``, from one row per ``cell``.

    Returns ``row_count``, ``missing_count`` and ``inferred_type`` for each column identified by
    ``column_keys``. If all non-missing cells are flagged ``dated``, the type is ``datetime64[ns]``.
    """
    cell_format = F.when(
        col("dated") & ~is_blank("cell"), _CellFormat.DATE.value
    ).otherwise(_classify_cell_format("cell"))
    inferred_type = _infer_primitive_type().when(
        col("forms") == _CellFormat.DATE.value, "datetime64[ns]"
    )
    counts = _count_cell_formats(cells.withColumn("form", cell_format), column_keys)
    return counts.withColumn("inferred_type", inferred_type.otherwise("str")).drop(
        "forms"
    )


def find_type_violations(
    df: DataFrame, column_types: Mapping[str, ColumnType], group_keys: Sequence[str]
) -> DataFrame:
    """Validate string columns against their declared numeric types, per group and ``column_name``.

    Returns ``line_count``, ``blank_cells`` and ``junk_cells``, plus the sequence number
    (``first_junk_seq``) and raw text (``first_junk``) of the first invalid cell.
    """
    cells = df.unpivot(
        [*group_keys, SEQ], list(map(col, column_types)), "column_name", "cell"
    )
    integer_columns = [
        name
        for name, column_type in column_types.items()
        if column_type is ColumnType.WHOLE
    ]
    is_valid = F.when(
        col("column_name").isin(integer_columns),
        ColumnType.WHOLE.parse("cell").isNotNull(),
    )
    is_valid = is_valid.otherwise(ColumnType.NUMBER.parse("cell").isNotNull())
    # Nearly all cells are valid and are aggregated into one group per column before the shuffle.
    invalid_value = F.when(~is_valid, F.coalesce("cell", F.lit("")))
    value_counts = cells.groupBy(
        *group_keys, "column_name", invalid_value.alias("fault")
    ).agg(F.count("*").alias("cells"), F.min(SEQ).alias(SEQ))

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, col("cells")).otherwise(0))

    invalid_seq = F.when(~is_blank("fault"), col(SEQ))
    return value_counts.groupBy(*group_keys, "column_name").agg(
        F.sum("cells").alias("line_count"),
        count_where(col("fault").isNotNull() & is_blank("fault")).alias("blank_cells"),
        count_where(~is_blank("fault")).alias("junk_cells"),
        F.min(invalid_seq).alias("first_junk_seq"),
        F.min_by("fault", invalid_seq).alias("first_junk"),
    )


def _count_cell_formats(cells: DataFrame, column_keys: Sequence[str]) -> DataFrame:
    return cells.groupBy(*column_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(col("form") == _CellFormat.MISSING.value).alias("missing_count"),
        F.bit_or("form").alias("forms"),
    )


def _infer_primitive_type() -> Column:
    """Build the ``when`` branches that infer a numeric or boolean type from a column's formats."""
    formats = col("forms")
    is_complete = col("missing_count") == 0
    return (
        F.when(is_complete & (formats == _CellFormat.INTEGER.value), "int")
        .when(formats <= int(_CellFormat.INTEGER | _CellFormat.DECIMAL), "float")
        .when(is_complete & (formats == _CellFormat.BOOLEAN.value), "bool")
    )


def _to_text_sql(field: StructField) -> str:
    """Return a SQL expression that renders ``field`` as a string.

    Numbers are replaced by a placeholder, since all values of a numeric type share one format.
    """
    value = quoted(field.name)
    if isinstance(field.dataType, NumericType):
        placeholder = "0" if isinstance(field.dataType, IntegralType) else "0.0"
        return f"if({value} IS NULL OR isnan({value}), NULL, '{placeholder}')"
    return f"CAST({value} AS string)"


@column_function
def _classify_cell_format(text: Column) -> Column:
    """Classify a cell's format. Words and plain integers (most cells) skip trimming and parsing."""
    is_word = text.between("A", "~")
    numeric_format = F.when(text.rlike("[.eE]"), _CellFormat.DECIMAL.value).otherwise(
        _CellFormat.INTEGER.value
    )
    may_be_boolean = ~is_word | F.substring(text, 1, 1).isin(*"tTfF")
    return (
        F.when(is_blank(text) | text.isin(*NULL_WORDS), _CellFormat.MISSING.value)
        .when(~is_word & text.rlike(r"\A\d{1,13}+\z"), _CellFormat.INTEGER.value)
        .when(~is_word & parse_number(text).isNotNull(), numeric_format)
        .when(
            may_be_boolean & lower_key(text).isin("true", "false"),
            _CellFormat.BOOLEAN.value,
        )
        .otherwise(_CellFormat.TEXT.value)
    )
