"""Text-to-value parsers for raw import fields.

Every import field arrives as text. These expressions read it without raising:
a field that cannot be read yields NULL, and the ``valid_*`` twins tell a
blank field (loads as NULL) apart from an unreadable one (a reject).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from banqueteer.config import FALSE_WORDS, INT_MAX, TRUE_WORDS

_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trim spaces (only spaces) and turn the empty result into NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def parse_date(c: Column | str) -> Column:
    """A calendar date written as four-digit year, month and day of one or two digits."""
    t = blank_to_null(c)
    return F.when(t.rlike(_DATE_PATTERN), F.try_to_date(t, "yyyy-M-d"))


def valid_date_text(c: Column | str) -> Column:
    """True when the field is blank or a readable date."""
    return blank_to_null(c).isNull() | parse_date(c).isNotNull()


def parse_decimal(c: Column | str, precision: int = 18, scale: int = 4) -> Column:
    """An optional sign, digits and an optional fraction, as a decimal."""
    t = blank_to_null(c)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast(f"decimal({precision},{scale})"))


def valid_decimal_text(c: Column | str) -> Column:
    """True when the field is blank or a number that its column can hold."""
    return blank_to_null(c).isNull() | parse_decimal(c).isNotNull()


def parse_bool(c: Column | str) -> Column:
    """true/false, t/f, yes/no, y/n, on/off, 1/0 in any case."""
    t = F.lower(blank_to_null(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def valid_bool_text(c: Column | str) -> Column:
    t = F.lower(blank_to_null(c))
    return t.isNull() | t.isin(*TRUE_WORDS, *FALSE_WORDS)


def slug(name: Column | str) -> Column:
    """Lower-case a name and turn every run outside a-z0-9 into one dash; edge dashes stay."""
    return F.regexp_replace(F.lower(_col(name)), r"[^a-z0-9]+", "-")


def digits_of(c: Column | str) -> Column:
    """All ASCII digits of a text in order; NULL when there are none."""
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit(""))


def digits_overflow_int(c: Column | str) -> Column:
    """True when the digits of a text, read as a number, exceed the 32-bit range."""
    d = F.regexp_replace(digits_of(c), r"^0+(?=[0-9])", "")
    return (F.length(d) > 10) | ((F.length(d) == 10) & (d > F.lit(str(INT_MAX))))


def whole_number_int(c: Column | str) -> Column:
    """An optional '-' followed by digits that fits a 32-bit integer, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER_PATTERN), t.try_cast("int"))
