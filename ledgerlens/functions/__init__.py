"""Column expressions shared by every analysis (all JVM-side built-ins)."""

from ledgerlens.functions.numbers import (
    parse_amount, parse_integer, is_integer_text, amount_digits_bucket,
)
from ledgerlens.functions.time import (
    month_start, month_label, utc_day, valid_epoch, month_label_of,
)

__all__ = [
    "parse_amount", "parse_integer", "is_integer_text", "amount_digits_bucket",
    "month_start", "month_label", "utc_day", "valid_epoch", "month_label_of",
    
]
