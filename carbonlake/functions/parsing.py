"""Column expressions that read landed text values.

Landed tables carry every data value as text exactly as it arrived in a CSV line.
These builders turn that text into typed values without ever throwing under ANSI
mode: anything that is not well formed becomes null instead of failing the job.
All of them are plain Catalyst expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, ASCII digits with an optional fraction, optional exponent.
# ``\z`` anchors at the very end, so a trailing newline is not accepted.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# A registry id: "EU" followed by six ASCII digits, exact case, untrimmed.
INSTALLATION_ID_PATTERN = r"^EU[0-9]{6}\z"

# A report date: yyyy-MM-dd at the start of the trimmed text.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Tokens that mean "no value" when counting values lost to parsing.
MISSING_TOKENS = ("NaN", "nan", "NA", "N/A", "n/a", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Parse text as a double; null for anything that is not a plain number.

    The text is trimmed of spaces first. ``NaN``, ``1d``, ``1,000``, ``n/a`` and
    empty text all give null, so NaN never reaches a comparison.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def truncate_year(number: Column) -> Column:
    """Truncate a parsed number toward zero to an int year (null when out of int range)."""
    return number.try_cast("int")


def year_in_range(number: Column, low: int = 2005, high: int = 2100) -> Column:
    """True when the number, truncated to an integer, lies in ``low..high``.

    Null when the number is missing or too large for an int. The number is
    mentioned once, so a filter works it out once.
    """
    return truncate_year(number).isin(*range(low, high + 1))


def is_blank(c: Column | str) -> Column:
    """Null, or nothing but spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def is_null_or_empty(c: Column | str) -> Column:
    """Null or exactly the empty string."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_valid_installation_id(c: Column | str) -> Column:
    """True for ``EU`` plus six ASCII digits; false (never null) otherwise."""
    c = _col(c)
    return F.coalesce(c.rlike(INSTALLATION_ID_PATTERN), F.lit(False))


def report_date(c: Column | str) -> Column:
    """The valid yyyy-MM-dd date at the start of the trimmed text, else null."""
    head = F.substring(F.trim(_col(c)), 1, 10)
    return F.when(head.rlike(DATE_PREFIX_PATTERN), head.try_cast("date"))


def is_present(c: Column | str) -> Column:
    """A value is present unless null, blank, or one of the missing-value tokens."""
    c = _col(c)
    return ~is_blank(c) & ~c.isin(*MISSING_TOKENS)
