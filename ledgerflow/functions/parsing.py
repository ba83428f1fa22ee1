"""Parsing of landed order text into typed values.

Landed files carry dates and amounts as text written by hand or by other
systems. The rules are strict and explicit so that every value is either read
exactly or reported as unreadable:

* white space (spaces, tabs, line breaks) around a value is ignored;
* a date is ``YYYY-MM-DD``, optionally followed by one space or ``T`` and a
  time ``HH:MM:SS``; it must be a real calendar date;
* an amount is an optional sign, digits, and optionally a point and digits;
* null, empty or blank text is a missing value, not an unreadable one.

Everything is a built-in expression, so parsing stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space around a value: space, tab, line feed,
# carriage return.
_WS = "[ \\t\\n\\r]"
_DATE_RE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"
_AMOUNT_RE = "^[+-]?[0-9]+([.][0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Text without leading and trailing white space (null stays null)."""
    return F.regexp_replace(_col(c), f"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True for empty or white-space-only text, false for null."""
    return F.when(_col(c).isNull(), F.lit(False)).otherwise(strip_ws(c) == F.lit(""))


def _present(c: Column | str) -> Column:
    """True when the text is non-null and not blank."""
    return _col(c).isNotNull() & (strip_ws(c) != F.lit(""))


def parse_order_date(c: Column | str) -> Column:
    """The date written in the text, or null when missing or unreadable."""
    t = strip_ws(c)
    return F.when(t.rlike(_DATE_RE), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def parse_amount(c: Column | str) -> Column:
    """The amount written in the text as a double, or null."""
    t = strip_ws(c)
    return F.when(t.rlike(_AMOUNT_RE), t.try_cast("double"))


def date_text_valid(c: Column | str) -> Column:
    """False only for present text that is not a readable date."""
    return ~_present(c) | parse_order_date(c).isNotNull()


def amount_text_valid(c: Column | str) -> Column:
    """False only for present text that is not a readable amount."""
    return ~_present(c) | parse_amount(c).isNotNull()
