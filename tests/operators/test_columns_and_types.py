from datetime import date
from decimal import Decimal

import pytest

from billfold.errors import MissingColumnsError, ColumnTypeMismatchError
from billfold.functions import text_key
from billfold.operators import columns
from billfold.operators.coercion import (
    ColumnType,
    coerce_lenient,
    coerce_strict,
    require_numeric_types,
)
from billfold.operators.lists import normalised_key
from billfold.operators.profiling import profile_tables
from tests.support.frames import assert_rows


def make_table_with_headers(spark, *names):
    return columns.create_literal_table(spark, **dict.fromkeys(names, ["x"]))


def test_apply_layout_selects_existing_columns_in_layout_order(spark):
    df = make_table_with_headers(spark, "B", "Agency comm.", "C")
    assert columns.apply_layout(df, ["Agency comm.", "B", "D"]).columns == [
        "Agency comm.",
        "B",
    ]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="the feed lacks columns: b, c"):
        columns.require_columns(
            make_table_with_headers(spark, "a"), ["a", "b", "c"], "the feed"
        )


def test_finds_columns_by_alias_and_substring(spark):
    df = columns.strip_headers(
        make_table_with_headers(
            spark, "Period Num", " Period ", "ALDER 1st", "Alder 2nd"
        )
    )
    assert (
        columns.find_column_by_alias(df, ["Period #", "Period", "Period Num"])
        == "Period"
    )
    assert columns.find_column_containing(df, "Alder") == "ALDER 1st"
    with pytest.raises(MissingColumnsError, match="Month or Week"):
        columns.find_column_by_alias(df, ["Month", "Week"])
    with pytest.raises(MissingColumnsError, match="Birch"):
        columns.find_column_containing(df, "Birch")


def test_doubles_follow_same_coercion_rules_as_strings(spark):
    values = [12.0, 1.00005, 1e13, float("nan"), float("-inf"), None]
    df = spark.createDataFrame(
        [(value, value) for value in values], "whole double, money double"
    )
    coerced = coerce_lenient(df, {"whole": ColumnType.WHOLE, "money": ColumnType.MONEY})
    assert_rows(
        coerced, [(12, Decimal(12)), (None, Decimal("1.0001")), *[(None, None)] * 4]
    )


def test_lenient_coercion_preserves_large_values_in_integer_columns(spark):
    df = columns.create_literal_table(spark, order_no=[2**62])
    assert_rows(coerce_lenient(df, {"order_no": ColumnType.WHOLE}), [(2**62,)])


def test_strict_coercion_allows_blanks_but_rejects_invalid_values(spark):
    def coerce_values(*values):
        return coerce_strict(
            columns.create_literal_table(spark, ad_no=values),
            {"ad_no": ColumnType.WHOLE},
        )

    assert_rows(coerce_values("12.0", " ", None), [(12,), (None,), (None,)])
    with pytest.raises(
        ColumnTypeMismatchError, match=r"ad_no \(declared whole, holds 1\.5\)"
    ):
        coerce_values("12", "1.5")


def test_require_numeric_types_reports_mismatched_columns(spark):
    df = columns.create_literal_table(spark, a=[1.0], b=["1"], c=[1], d=["x"])
    column_types = {
        "a": ColumnType.WHOLE,
        "b": ColumnType.MONEY,
        "c": ColumnType.MONEY,
        "d": ColumnType.DAY,
    }
    with pytest.raises(ColumnTypeMismatchError) as exc_info:
        require_numeric_types(df, column_types, "the feed")
    assert exc_info.value.columns == ("a", "b")


def test_double_ids_normalise_to_plain_decimal_strings(spark):
    df = columns.create_literal_table(spark, id=[12345678.0, 1.5, None])
    assert_rows(
        df.select(normalised_key(df, "id", text_key)),
        [("12345678",), ("1.5",), (None,)],
    )


def test_profiling_infers_narrowest_type_that_fits_all_values(spark):
    cases = {
        "digits": (["1", " -2"], 0, "int"),
        "digits with gap": (["1", "NA"], 1, "float"),
        "pointed.": (["1", "2.0"], 0, "float"),
        "empty": ([" ", None], 2, "float"),
        "one junk cell": (["1", "1,200"], 0, "str"),
        "truth": (["True", " FALSE"], 0, "bool"),
        "truth with gap": (["true", None], 1, "str"),
        "date text": (["2025-01-01", "3/1/25"], 0, "str"),
        "bigint": ([1, 10**15], 0, "int"),
        "double": ([1.0, float("nan")], 1, "float"),
        "boolean": ([True, False], 0, "bool"),
        "date": ([date(2025, 1, 1), None], 1, "datetime"),
    }
    df = columns.create_literal_table(
        spark, **{name: case[0] for name, case in cases.items()}
    )
    expected = [
        ("feed", name, position, 2, *case[1:])
        for position, (name, case) in enumerate(cases.items(), 1)
    ]
    assert_rows(profile_tables({"feed": df}), expected)
