"""The cell rules once more, as DuckDB expressions.

The ``sql`` modules of this library state each job's result a second time, in plain SQL for
another engine. They share no code with the jobs, and the tests compare the two.
"""

_SPACE = r"[\s\x0b\x{85}\p{Z}]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/(\d\d){1,2})( \d\d?(:\d\d){1,2})?"
_TIME_OF_DAY_FORMATS = ("", " %H:%M", " %H:%M:%S")
_TIME_FORMATS = [
    day + clock for day in ("%Y-%m-%d", "%m/%d/%Y") for clock in _TIME_OF_DAY_FORMATS
]


def strip_whitespace(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def blank(cell: str) -> str:
    return f"(coalesce({strip_whitespace(cell)}, '') = '')"


def casefold(cell: str) -> str:
    return f"replace(replace(lower({cell}), 'ß', 'ss'), 'ς', 'σ')"


def lower_key(cell: str) -> str:
    return f"lower({strip_whitespace(cell)})"


def text_key(cell: str) -> str:
    return f"nullif({casefold(strip_whitespace(cell))}, '')"


def id_key(cell: str) -> str:
    return (
        rf"nullif(regexp_replace({casefold(strip_whitespace(cell))}, '\.0+$', ''), '')"
    )


def _extract_numeric_text(cell: str) -> str:
    """The cell's text if it is a number, else null. Doubles are taken as their shortest text."""
    text = strip_whitespace(f"CAST({cell} AS VARCHAR)")
    is_number = f"regexp_full_match({text}, '{_NUMBER}') AND abs(TRY_CAST({text} AS DOUBLE)) < 1e13"
    return f"(CASE WHEN {is_number} THEN {text} END)"


def parse_number(cell: str) -> str:
    return f"CAST({_extract_numeric_text(cell)} AS DOUBLE)"


def money(cell: str) -> str:
    return f"CAST({_extract_numeric_text(cell)} AS DECIMAL(18, 4))"


def whole(cell: str) -> str:
    return f"(CASE WHEN {parse_number(cell)} % 1 = 0 THEN CAST({parse_number(cell)} AS BIGINT) END)"


def order_key(cell: str) -> str:
    bare = f"replace({strip_whitespace(cell)}, ',', '')"
    return f"coalesce(CAST({whole(bare)} AS VARCHAR), {casefold(bare)}, '')"


def parse_timestamp(cell: str) -> str:
    text = strip_whitespace(cell)
    full_year = rf"regexp_replace({text}, '/(\d\d)( |$)', '/20\1\2')"
    parsed = f"try_strptime({full_year}, {_TIME_FORMATS})"
    return f"(CASE WHEN regexp_full_match({text}, '{_TIME}') THEN {parsed} END)"


def day(cell: str) -> str:
    return f"CAST({parse_timestamp(cell)} AS DATE)"


def truncate_to_month(date: str) -> str:
    return f"CAST(date_trunc('month', {date}) AS DATE)"


def mark(cell: str) -> str:
    return f"nullif(nullif(upper({strip_whitespace(cell)}), ''), 'NAN')"


def matches_publisher(cell: str, publisher: str) -> str:
    """``publisher`` is an expression, such as a quoted name."""
    return f"contains(lower({cell}), lower({publisher}))"


def total(amount: str, where: str = "true") -> str:
    return f"CAST(coalesce(sum({amount}) FILTER ({where}), 0) AS DECIMAL(28, 4))"


def first_non_null_values(*columns: str) -> str:
    """Each column's first non-null value by ``seq``, under its own name."""
    return ", ".join(
        f"first({c} ORDER BY seq) FILTER ({c} IS NOT NULL) AS {c}" for c in columns
    )


def flag(condition: str) -> str:
    return f"(CASE WHEN {condition} THEN 1 ELSE 0 END)"
