"""Column expressions shared by the operators.

Everything here builds Spark ``Column`` objects from built-in functions, so it
stays inside whole-stage code generation.
"""

from martlens.functions.dates import (
    TIMESTAMP_PATTERN,
    month_after,
    parse_timestamp,
)
from martlens.functions.numbers import money_sum, nan_to_null, null_as_zero

__all__ = [
    "TIMESTAMP_PATTERN",
    "month_after",
    "parse_timestamp",
    "money_sum",
    "nan_to_null",
    "null_as_zero",
]
