"""Column expressions shared by the jobs; all evaluate inside the JVM."""

from barflow.functions.calendar import (
    is_trading_day, nth_trading_day_after, trading_days_between,
)
from barflow.functions.symbols import canonical_symbol
from barflow.functions.values import (
    earliest, latest, nan_to_null, ntz_literal, same_values, usable,
)

__all__ = [
    "canonical_symbol", "nan_to_null", "ntz_literal", "usable",
    "same_values", "earliest", "latest", "is_trading_day",
    "trading_days_between", "nth_trading_day_after",
]
