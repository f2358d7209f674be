"""The trading calendar: weekdays except 1 January, 4 July and 25 December.

Everything here is a plain Spark expression (closed forms and short
arrays), so calendar arithmetic runs vectorised inside whole-stage codegen
instead of in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-date market holidays as (month, day); no weekend shifting.
HOLIDAYS = [(1, 1), (7, 4), (12, 25)]

# A Monday, so whole weeks since it contain exactly five weekdays.
_MONDAY = "1970-01-05"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _is_holiday(d: Column) -> Column:
    cond = F.lit(False)
    for month, day in HOLIDAYS:
        cond = cond | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    return cond


def is_trading_day(col: str | Column) -> Column:
    """True on weekdays that are not 1 January, 4 July or 25 December."""
    d = _c(col)
    return F.dayofweek(d).between(2, 6) & ~_is_holiday(d)


def _weekdays_before(d: Column) -> Column:
    """Weekdays in [_MONDAY, d) (negative before it): a closed form."""
    days = F.datediff(d, F.lit(_MONDAY).cast("date"))
    weeks = F.floor(days / 7)
    rest = days - weeks * 7
    return (weeks * 5 + F.least(rest, F.lit(5))).cast("long")


def trading_days_between(start: str | Column, end: str | Column) -> Column:
    """Number of trading days strictly between ``start`` and ``end``."""
    s, e = _c(start), _c(end)
    weekdays = _weekdays_before(e) - _weekdays_before(F.date_add(s, 1))
    holidays = F.size(F.filter(
        F.flatten(F.transform(F.sequence(F.year(s), F.year(e)), _holiday_array)),
        lambda h: (h > s) & (h < e) & F.dayofweek(h).between(2, 6),
    ))
    return F.greatest(weekdays - holidays, F.lit(0)).cast("int")


def _holiday_array(year: Column) -> Column:
    return F.array(*[F.make_date(year, F.lit(m), F.lit(d)) for m, d in HOLIDAYS])


def nth_trading_day_after(col: str | Column, n: int | Column) -> Column:
    """The n-th trading day after the given date (n >= 1, small)."""
    d = _c(col)
    n_col = F.lit(n) if isinstance(n, int) else n
    # n trading days fit in 2n + 10 calendar days: weekends plus holidays.
    days = F.sequence(F.date_add(d, 1), F.date_add(d, n_col * 2 + 10))
    return F.element_at(F.filter(days, is_trading_day), n_col)
