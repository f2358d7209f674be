"""Ticker normalisation.

Tickers arrive typed by people and vendors: case differs and surrounding
white space is noise.  Every comparison of symbols goes through
:func:`canonical_symbol`, so ``' abcd-b'`` and ``'ABCD-B'`` are one series,
and a ticker is always data, never part of a table name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_symbol(col: str | Column) -> Column:
    """Upper-cased ticker with surrounding white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c, F.lit(" \t\n\r\x0b\x0c")))
