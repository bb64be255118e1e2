"""Strict integer parsing of exported number text.

Exports carry amounts as text, usually plain digits and often above 2^64.
A number is valid only when it is ASCII digits with an optional sign and
optional surrounding whitespace; decimals, exponents, hex, empty text and
NULL are invalid.  A bare cast would accept ``1.5`` or ``1e3`` and would
change results, so the text is matched first and only the captured digits
are cast.  Amounts become ``decimal(38,0)`` so sums stay exact; a text of
more than 38 significant digits becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace accepted around a number: space, tab, LF, CR, form feed, VT.
BLANK = r"[ \t\n\r\f\x0B]"
INTEGER_TEXT = rf"^{BLANK}*([+-]?[0-9]+){BLANK}*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    """True when the text is a plain integer (NULL text gives NULL)."""
    return _col(c).rlike(INTEGER_TEXT)


def parse_integer(c: Column | str, to: str = "bigint") -> Column:
    """Cast integer text to ``to``; anything else (or overflow) is NULL.

    One regular-expression pass: the captured digits are empty when the text
    does not match.
    """
    digits = F.regexp_extract(_col(c), INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast(to))


def parse_amount(c: Column | str) -> Column:
    """Exact amount as ``decimal(38,0)``, NULL when the text is invalid."""
    return parse_integer(c, "decimal(38,0)")


def amount_digits_bucket(amount: Column | str) -> Column:
    """-1 for negatives, 0 for zero, else the number of decimal digits."""
    a = _col(amount)
    return (F.when(a < 0, F.lit(-1))
            .when(a == 0, F.lit(0))
            .otherwise(F.length(a.cast("string"))).cast("int"))
