"""Column expressions that use only Spark built-in functions and run in the JVM."""

from billfold.functions.aggregates import SEQ, first_present, first_sighting, money_sum
from billfold.functions.base import ColumnOrName, col, let, quoted, to_column
from billfold.functions.dates import (
    month_start,
    months_apart,
    move_to_year,
    parse_day,
    parse_time,
    short_date,
)
from billfold.functions.flags import as_flag, mark, yes_no
from billfold.functions.keys import (
    id_key,
    job_digits,
    lower_key,
    market_job_key,
    market_name,
    order_key,
    text_key,
)
from billfold.functions.numbers import (
    MONEY,
    MONEY_TOTAL,
    NUMBER_LIMIT,
    parse_money,
    parse_number,
    parse_whole,
)
from billfold.functions.text import (
    NULL_WORDS,
    casefold,
    is_blank,
    mentions,
    strip,
    stripped_or_null,
)

__all__ = [
    "MONEY",
    "MONEY_TOTAL",
    "NULL_WORDS",
    "NUMBER_LIMIT",
    "SEQ",
    "ColumnOrName",
    "as_flag",
    "casefold",
    "col",
    "first_present",
    "first_sighting",
    "id_key",
    "is_blank",
    "job_digits",
    "let",
    "lower_key",
    "mark",
    "market_job_key",
    "market_name",
    "mentions",
    "money_sum",
    "month_start",
    "months_apart",
    "move_to_year",
    "order_key",
    "parse_day",
    "parse_money",
    "parse_number",
    "parse_time",
    "parse_whole",
    "quoted",
    "short_date",
    "strip",
    "stripped_or_null",
    "text_key",
    "to_column",
    "yes_no",
]
