"""Lenient text parsing for hand-made report files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation, surrounding blanks allowed. Thousands
# separators, 'NaN', 'n/a' and other words do not match and parse to NULL.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Flag texts read as true after stripping blanks and upper-casing.
TRUE_FLAGS = ["YES", "TRUE", "1", "X"]


def strip_all(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def lenient_number(text: Column) -> Column:
    """Parse a number; anything that is not a plain number becomes NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), strip_all(text).try_cast("double"))


def lenient_year(text: Column) -> Column:
    """Parse a year such as '2023' or '2023.0'; fractions and junk become NULL."""
    value = lenient_number(text)
    return F.when(value == F.floor(value), value.cast("long")).cast("int")


def truthy_flag(text: Column) -> Column:
    """True for 'yes', 'true', '1' or 'x' in any case and padding; else false."""
    return F.coalesce(F.upper(strip_all(text)).isin(TRUE_FLAGS), F.lit(False))


def whole_number(text: Column) -> Column:
    """The integer a text spells after trimming; NULL when it is not a whole number."""
    trimmed = strip_all(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("int"))


def bool_word(text: Column) -> Column:
    """'true' or 'false' in any case after trimming; anything else is NULL."""
    word = F.lower(strip_all(text))
    return F.when(word == "true", F.lit(True)).when(word == "false", F.lit(False))


def collapse_spaces(text: Column) -> Column:
    """Upper-case, collapse runs of white space to one space and trim the ends."""
    return strip_all(F.regexp_replace(F.upper(text), r"\s+", " "))
