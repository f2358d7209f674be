"""NaN/null handling and arrival-ordered picks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(ts: dt.datetime) -> Column:
    """A zone-free timestamp literal.

    Built from text, so the value never depends on the Python process's or
    the session's time zone (a ``datetime`` literal would be converted
    through both).
    """
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def nan_to_null(col: str | Column) -> Column:
    """The value, with NaN turned into NULL (so aggregates skip it)."""
    return F.nanvl(_c(col), F.lit(None).cast("double"))


def usable(col: str | Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def same_values(left: Sequence[str | Column], right: Sequence[str | Column]) -> Column:
    """Element-wise equality where NULL equals NULL and NaN equals NaN.

    Spark's null-safe ``<=>`` already treats NaN as equal to NaN.
    """
    cond = F.lit(True)
    for a, b in zip(left, right, strict=True):
        cond = cond & _c(a).eqNullSafe(_c(b))
    return cond


def earliest(order: Iterable[str], values: Iterable[str]) -> Column:
    """Aggregate: the values of the row that is first in ``order``.

    ``min`` over a struct compares field by field, so the struct's leading
    fields decide.  It is an ordinary declarative aggregate, so Spark
    pre-aggregates it before the shuffle and a key with millions of copies
    never lands in one task as raw rows.
    """
    return F.min(F.struct(*[F.col(c) for c in (*order, *values)]))


def latest(order: Iterable[str], values: Iterable[str]) -> Column:
    """Aggregate: the values of the row that is last in ``order``."""
    return F.max(F.struct(*[F.col(c) for c in (*order, *values)]))
