"""Join keys for matching billing rows to manually maintained reference lists.

Each list has its own join key, with different normalization rules::

    input         lower_key     text_key      id_key      order_key
    " Weiß "      weiß          weiss         weiss       weiss
    "1200.0"      1200.0        1200.0        1200        1200
    "01,200"      01,200        01,200        01,200      1200
    " "           (empty)       null          null        (empty)

Null keys never match. Most values are already trimmed ASCII and take a fast path.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.base import ColumnOrName, column_function, to_column
from billfold.functions.numbers import parse_whole
from billfold.functions.text import (
    TRIMMED_CONTENT,
    casefold,
    is_ascii,
    is_tidy,
    replace_text,
    strip,
)

# Placeholders that a market list uses for publications without a market.
MISSING_MARKET_VALUES = ("", "nan", "None")
# Sentinel for a missing job number, so that the job's revenue is still reported.
MISSING_JOB_NUMBER = "<NA>"

# Captures trimmed text without a trailing ".0", ".00", etc. No match if the result would be empty.
_CONTENT_BEFORE_POINT_ZERO = r"(?Us)\A\s*+(?!\.0++\s*+\z)(.+?)(?:\.0++)?(?<!\s)\s*+\z"


@column_function
def lower_key(text: Column) -> Column:
    """Build a trimmed, lowercase join key."""
    return F.lower(strip(text))


def _extract_casefolded(
    text: Column, pattern: str, group: int, is_full_match: Column
) -> Column:
    """Extract and case-fold a regex group. ``is_full_match`` is a cheap check for the fast path."""
    fast_path = F.when(is_full_match & is_ascii(text), F.lower(text))
    return fast_path.when(
        text.rlike(pattern), casefold(F.regexp_extract(text, pattern, group))
    )


@column_function
def text_key(text: Column) -> Column:
    """Build a trimmed, case-folded join key, or null for blank input."""
    return _extract_casefolded(text, TRIMMED_CONTENT, 0, is_tidy(text))


@column_function
def id_key(text: Column) -> Column:
    """Like ``text_key``, but drop the ``.0`` that spreadsheets append. Leading zeros are kept."""
    return _extract_casefolded(
        text, _CONTENT_BEFORE_POINT_ZERO, 1, is_tidy(text) & ~text.contains(".0")
    )


@column_function
def order_key(text: Column) -> Column:
    """Normalize integers in any notation to digits; otherwise case-fold and remove commas.

    All blank values map to the empty string.
    """
    without_commas = replace_text(F.regexp_extract(text, TRIMMED_CONTENT, 0), ",", "")
    digits = parse_whole(replace_text(text, ",", "")).cast("string")
    fallback = F.coalesce(digits, casefold(without_commas), F.lit(""))
    return F.when(text.rlike(r"\A[1-9]\d*\z"), text).otherwise(fallback)


@column_function
def market_name(text: Column) -> Column:
    """Return the trimmed market name, or null for a missing-market placeholder."""
    market = strip(text)
    return F.when(~market.isin(*MISSING_MARKET_VALUES), market)


@column_function
def job_digits(number: Column) -> Column:
    """Cast an integer job number to a string, replacing null with ``MISSING_JOB_NUMBER``."""
    return F.coalesce(number.cast("string"), F.lit(MISSING_JOB_NUMBER))


def market_job_key(market: ColumnOrName, job_number: ColumnOrName) -> Column:
    """Concatenate the market, if any, and the job number, since markets reuse job numbers."""
    return F.concat_ws("", to_column(market), to_column(job_number))
