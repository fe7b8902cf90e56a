"""Parsing of text fields as they arrive in raw extracts.

All functions return Column expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional minus sign, digits, optional fraction (12, -3, 2.70).
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"

# The one timestamp layout raw extracts may use: yyyy-MM-dd HH:mm:ss, from year 1 and
# without leap seconds. Nothing may follow, not even a line feed.
TIMESTAMP_LAYOUT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

MONEY = "decimal(18,4)"


def col(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


# White space removed from both ends of text fields: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: str | Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) from both ends; null stays null."""
    return F.trim(col(c), F.lit(WHITE_SPACE))


def parse_whole_number(c: str | Column) -> Column:
    """Parse a plain decimal and truncate it toward zero to a bigint.

    Null when the text is null or not a plain decimal. Truncation takes the
    integer digits as written, so no rounding of long fractions can move it.
    """
    s = strip_ws(c)
    digits = F.substring_index(s, ".", 1)
    return F.when(s.rlike(PLAIN_DECIMAL), digits.try_cast("bigint"))


def parse_money(c: str | Column) -> Column:
    """Parse a plain decimal into decimal(18,4); null when null or unparseable."""
    s = strip_ws(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(MONEY))


def line_amount(quantity: str | Column, price: str | Column) -> Column:
    """Quantity times price as money; null when it does not fit."""
    return F.try_multiply(col(quantity), col(price)).try_cast(MONEY)


def parse_timestamp_strict(c: str | Column) -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm:ss' into timestamp_ntz.

    Null for any other layout and for impossible values such as 30 February,
    so the result never depends on the session time zone.
    """
    c = col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).try_cast("int")

    return F.when(
        c.rlike(TIMESTAMP_LAYOUT),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )
