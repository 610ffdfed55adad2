"""Lenient parsing of spreadsheet text into numbers, flags and timestamps.

Exports typed by hand carry padding, odd case and junk. These expressions turn a value
into null (or 0 for flags) instead of failing, and never depend on other rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed, carriage
# return, space, next line, no-break space, ogham space mark, en quad through hair space,
# line separator, paragraph separator, narrow no-break space, medium mathematical space
# and ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Optional sign, digits, optional decimal part, optional exponent.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Flag words: text meaning true, and text meaning false (compared lower-cased).
TRUE_WORDS = ["1", "true", "t", "yes", "y"]
FALSE_WORDS = ["0", "false", "f", "no", "n"]

# Issuer reasons that label a dispute as fraud.
FRAUD_REASONS = ["fraudulent", "unrecognized", "general"]

# Accepted timestamp shapes: ISO with a space, ISO with a T and up to six fraction
# digits, and US month/day/year with minutes.
_ISO_SPACE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
_ISO_T = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9](\.[0-9]{1,6})?)$"
_US = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Text without leading and trailing Unicode white space (tabs, NBSP and the like too).
    ``trim`` with a character set strips any of those characters, without a regex."""
    return F.trim(_col(c).cast("string"), F.lit(WHITE_SPACE))


def is_number_text(c: Column | str) -> Column:
    """True when the trimmed text is a plain decimal number, false for junk, null for null."""
    return trim_text(c).rlike(NUMBER_PATTERN)


def parse_number(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed text to double when it is a plain decimal number, else null. Pass
    ``trimmed=True`` for text already trimmed."""
    t = _col(c) if trimmed else trim_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_flag(c: Column | str, trimmed: bool = False) -> Column:
    """Flag text to 0/1: yes-words 1, no-words 0, other numbers 1 unless zero, all else 0."""
    t = F.lower(_col(c) if trimmed else trim_text(c))
    return (
        F.when(t.isin(TRUE_WORDS), F.lit(1))
        .when(t.isin(FALSE_WORDS), F.lit(0))
        .when(t.rlike(NUMBER_PATTERN), F.when(t.try_cast("double") != 0, 1).otherwise(0))
        .otherwise(F.lit(0))
        .cast("int")
    )


def parse_timestamp(c: Column | str, trimmed: bool = False) -> Column:
    """Order-time text to timestamp_ntz, or null when it is not one of the accepted shapes
    or names no real calendar time. Wall-clock parts are assembled directly, so the result
    does not depend on the session time zone."""
    t = _col(c) if trimmed else trim_text(c)

    def part(pattern: str, idx: int) -> Column:
        return F.regexp_extract(t, pattern, idx)

    def make(y, mo, d, h, mi, s) -> Column:
        return F.try_make_timestamp_ntz(
            y.cast("int"), mo.cast("int"), d.cast("int"), h.cast("int"), mi.cast("int"), s
        )

    iso_space = make(*(part(_ISO_SPACE, i) for i in range(1, 6)), part(_ISO_SPACE, 6).cast("decimal(8,6)"))
    iso_t = make(*(part(_ISO_T, i) for i in range(1, 6)), part(_ISO_T, 6).cast("decimal(8,6)"))
    us = make(part(_US, 3), part(_US, 1), part(_US, 2), part(_US, 4), part(_US, 5), F.lit(0).cast("decimal(8,6)"))
    return (
        F.when(t.rlike(_ISO_SPACE), iso_space)
        .when(t.rlike(_ISO_T), iso_t)
        .when(t.rlike(_US), us)
        .cast("timestamp_ntz")
    )


def normalize_reason(c: Column | str) -> Column:
    """Issuer reason trimmed and lower-cased; null stays null."""
    return F.lower(trim_text(c))


def reason_is_fraud(c: Column | str) -> Column:
    """1 when a normalized reason is fraud-like, else 0 (null included)."""
    return F.when(_col(c).isin(FRAUD_REASONS), 1).otherwise(0).cast("int")


def field_names(names) -> list[str]:
    """Column names trimmed and in lower case; a repeated one gets its number, as in ``gov_2``."""
    found: list[str] = []
    for name in (n.strip().lower() for n in names):
        number, own = 1, name
        while own in found:
            number += 1
            own = f"{name}_{number}"
        found.append(own)
    return found


def quoted(name: str) -> str:
    """A column name that may hold dots or spaces, as it is written in an expression."""
    return "`" + name.replace("`", "``") + "`"
