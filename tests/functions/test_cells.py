"""Test the column functions on edge cases and against Python's string and numeric semantics."""

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from billfold import functions as fn

INVALID_NUMBERS = [
    "1,200",
    "$5",
    "(5)",
    "12d",
    "NaN",
    "Infinity",
    "1e13",
    "-1e13",
    "1e999",
    "٣",
    ".",
]
INVALID_NUMBERS += ["1e", "0x10", "1 2", "1e99999999999", "", " ", None]
INVALID_DATES = [
    "2025-02-29",
    " 2/30/24",
    "13/1/25",
    "2025-3-1",
    "3/1/025",
    "2025-03-01T09:30",
    "TBD",
]
INVALID_DATES += [
    "3/1/25 24:00",
    "3/1/25 9:60",
    "3/1/25  9:30",
    "0000-01-01",
    "45000",
    "",
    None,
]

EXAMPLES = {
    fn.strip: {
        " a b\t": "a b",
        "\xa0é\n": "é",
        "a\nb": "a\nb",
        "\t ": "",
        "": "",
        None: None,
    },
    fn.is_blank: {None: True, "": True, "\xa0\t": True, " a": False, "é": False},
    fn.lower_key: {" Weiß ": "weiß", " ": "", None: None},
    fn.text_key: {
        " Weiß ": "weiss",
        "ẞ": "ss",
        "ΟΔΟΣ": "οδοσ",
        "Iı": "iı",
        "7.0": "7.0",
        " ": None,
    },
    fn.id_key: {
        "12.00": "12",
        " AC-2.0\t": "ac-2",
        "007": "007",
        "1.50": "1.50",
        "1.05": "1.05",
        "1.0.0": "1.0",
        "12 .0": "12 ",
        " .0": None,
        None: None,
    },
    fn.order_key: {
        "1,200.0": "1200",
        " 01200": "1200",
        "1.2e3": "1200",
        "-0": "0",
        "1.50": "1.50",
        "AB,1 ": "ab1",
        "12345678901234": "12345678901234",
        " ": "",
        None: "",
    },
    fn.market_name: {
        " East ": "East",
        "NaN": "NaN",
        "nan": None,
        "None": None,
        " ": None,
    },
    fn.mark: {" y": "Y", "Yes": "YES", "NaN": None, " ": None, None: None},
    fn.yes_no: {"1": "Y", " TRUE": "Y", "Y": "N", "1.0": "N", None: "N"},
    fn.parse_whole: {
        "12": 12,
        "12.0": 12,
        "\xa0012 ": 12,
        "1.2e1": 12,
        "-3": -3,
        "1.5": None,
    }
    | {"0e1000": 0, f"1{'0' * 1200}e-1200": 1, "-9999999999999.000": 1 - 10**13}
    | dict.fromkeys(["1e-30", "1e-999999999", f"1.{'0' * 40}1", *INVALID_NUMBERS]),
    fn.parse_number: {
        "1.5": 1.5,
        " +.1": 0.1,
        "5.": 5.0,
        "25E-31": 25e-31,
        "1e-999999999": 0.0,
        f" 9999999999999.{'9' * 40}": 1e13,
    }
    | dict.fromkeys(INVALID_NUMBERS),
    fn.parse_money: {
        "0.00005": Decimal("0.0001"),
        " -0.00005": Decimal("-0.0001"),
        "0.000049999": Decimal(0),
        "0e50": Decimal(0),
        "1e-999999999": Decimal(0),
        f" 0.00004{'9' * 40}": Decimal(0),
        f"15{'0' * 1200}e-1201": Decimal("1.5"),
        "1234e-2": Decimal("12.34"),
        "9999999999999.99995": Decimal(10**13),
    }
    | dict.fromkeys(INVALID_NUMBERS),
    fn.parse_day: {
        "2024-02-29": date(2024, 2, 29),
        "3/4/99": date(2099, 3, 4),
        " 3/4/99\t": date(2099, 3, 4),
        " 03/04/1999 23:59": date(1999, 3, 4),
        "2025-03-01 00:00:00\xa0": date(2025, 3, 1),
    }
    | dict.fromkeys(INVALID_DATES),
    fn.parse_time: {
        "3/9/25 2:30": datetime(2025, 3, 9, 2, 30),
        " 2025-03-01 23:59:58 ": datetime(2025, 3, 1, 23, 59, 58),
        "3/1/2025": datetime(2025, 3, 1),
    }
    | dict.fromkeys(INVALID_DATES),
}


def apply(spark, function, values) -> dict:
    df = spark.createDataFrame(
        pa.table({"Agency comm.": pa.array(list(values), pa.string())})
    )
    results = df.select(function("Agency comm.")).toArrow().column(0).to_pylist()
    return dict(zip(values, results))


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
@pytest.mark.parametrize(
    ("ansi", "zone"), [("true", "UTC"), ("false", "America/New_York")]
)
def test_edge_cases_across_ansi_modes_and_time_zones(
    spark, configure, function, ansi, zone
):
    configure("spark.sql.ansi.enabled", ansi)
    configure("spark.sql.session.timeZone", zone)
    assert apply(spark, function, EXAMPLES[function]) == EXAMPLES[function]


def test_shifts_date_to_as_of_year_and_formats_without_padding(spark):
    def shift_and_format(column):
        return fn.short_date(fn.move_to_year(fn.parse_day(column), date(2025, 10, 15)))

    expected = {
        "2019-03-04": "3/4/25",
        "2024-02-29": "2/28/25",
        "12/31/30": "12/31/25",
        None: None,
    }
    assert apply(spark, shift_and_format, expected) == expected


def test_mentions_matches_publisher_name_literally(spark):
    expected = {"The A.B. Press": True, "a.b.": True, "AxBx": False, None: None}
    assert (
        apply(spark, lambda column: fn.mentions(column, "A.B."), expected) == expected
    )


def test_casefold_matches_python_for_european_alphabets(spark):
    values = [
        f"a{chr(code_point)}"
        for code_point in [*range(0x20, 0x530), *range(0x1E00, 0x2000)]
    ]
    assert apply(spark, fn.casefold, values) == {
        text: text.casefold() for text in values
    }


@given(st.lists(st.text("aZß.0 \t\n\xa0é", max_size=6), min_size=200, max_size=200))
def test_id_key_matches_python(spark, values):
    expected = {
        value: re.sub(r"\.0+\Z", "", value.strip().casefold()) or None
        for value in values
    }
    assert apply(spark, fn.id_key, values) == expected


@given(st.lists(st.text("0159.e+- ", max_size=5), min_size=200, max_size=200))
def test_parse_money_matches_python_decimal(spark, values):
    def to_decimal(value):
        try:
            number = Decimal(value)
        except ArithmeticError:
            return None
        return (
            number.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if abs(number) < 10**13
            else None
        )

    assert apply(spark, fn.parse_money, values) == {
        value: to_decimal(value) for value in values
    }
