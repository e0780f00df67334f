"""Normalization of manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from billfold.functions.base import ColumnOrName, column_function

# Matches zero or more Unicode whitespace characters. Spark's built-in trim removes only U+0020.
PADDING = r"\p{IsWhiteSpace}*+"
# Matches the text between leading and trailing whitespace. Blank text does not match.
TRIMMED_CONTENT = r"(?Us)\S(?:.*\S)?"

# Placeholders that spreadsheet tools write for missing values.
NULL_WORDS = ("NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan", "None")

_DOTLESS_I = "ı"
_NONCHARACTER = chr(0xFDD0)


def replace_text(text: Column, old: str, new: str) -> Column:
    """Replace every literal occurrence of ``old`` with ``new``."""
    return F.replace(text, F.lit(old), F.lit(new))


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


@column_function
def is_tidy(text: Column) -> Column:
    """Cheaply check that no trimming is needed: both ends are visible ASCII characters."""
    return _starts_with_visible_ascii(text) & F.substring(
        text.cast("binary"), -1, 1
    ).between(b"!", b"~")


@column_function
def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


@column_function
def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.when(is_tidy(text), text).otherwise(
        F.regexp_extract(text, TRIMMED_CONTENT, 0)
    )


@column_function
def is_blank(text: Column) -> Column:
    """Check whether the value is null, empty or only whitespace. Never returns null."""
    return text.isNull() | (
        ~_starts_with_visible_ascii(text) & ~text.rlike(TRIMMED_CONTENT)
    )


@column_function
def stripped_or_null(text: Column) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return F.when(~is_blank(text), strip(text))


@column_function
def casefold(text: Column) -> Column:
    """Apply Unicode case folding, so that ``Straße`` and ``STRASSE`` compare equal.

    ``lower(upper(text))`` handles all but three letters, which are special-cased: it does not
    fully fold the final sigma or the capital sharp s, and it wrongly adds a dot to the dotless i.
    """
    folded = F.lower(F.upper(replace_text(text, _DOTLESS_I, _NONCHARACTER)))
    for old, new in (("ς", "σ"), ("ß", "ss"), (_NONCHARACTER, _DOTLESS_I)):
        folded = replace_text(folded, old, new)
    return folded


def mentions(text: ColumnOrName, substring: str) -> Column:
    """Check for a literal substring, ignoring case. Return null for null input."""
    return casefold(text).contains(substring.casefold())
