"""Forecast by example: earlier stretches of prices that look like the latest ones.

Stretches are compared by Pearson's correlation, which for stretches shifted
to mean 0 and scaled to length 1 is their product.  Most are ruled out before
it is worked out: with a stretch cut into a few segments, the product of the
segment means plus that of what the means leave over is never below the
correlation, and if even this falls short of the best matches so far, the
stretch cannot be one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.sources.sinks import materialize

#: Rows of a stretch, of what follows it, and of a segment.
ROWS, AHEAD, SEGMENT = 60, 5, 5
#: Symbols searched in one task, and queries looked for in it together: these bound its memory.
SHARD_SYMBOLS, BLOCK_QUERIES = 32, 1024
#: Queries held against a whole series at once.
SIDE_BY_SIDE = 64
#: The bound and the correlation are each rounded; a stretch this close to the limit is still looked at.
SLACK = 1e-9


class Stretches:
    """Stretches of equal length as rows, shifted and scaled so that their product is their correlation."""

    def __init__(self, closes: np.ndarray):
        apart = closes - closes.mean(1, keepdims=True)
        self.unit = apart / np.sqrt((apart ** 2).sum(1, keepdims=True))
        # Segment means, scaled to keep lengths, and the length of what they leave over.
        self.coarse = self.unit.reshape(len(closes), closes.shape[1] // SEGMENT, SEGMENT).sum(2) / SEGMENT ** 0.5
        self.rest = np.sqrt(np.clip(1 - (self.coarse ** 2).sum(1), 0, None))


def best_matches(closes: np.ndarray, dates: np.ndarray, queries: Stretches, before: np.ndarray, least: np.ndarray,
                 k: int) -> list[tuple[int, int, float]]:
    """Each query's best stretches of one series: (query, last row, correlation).

    At most ``k`` a query that share no row, each at least as good as the
    query's ``least``, and with the fifth row after it dated before ``before``.
    """
    if len(closes) < ROWS + AHEAD:
        return []
    frames = sliding_window_view(closes[:len(closes) - AHEAD], ROWS)
    there = np.flatnonzero(np.isfinite(frames).all(1) & (frames.max(1) != frames.min(1)))
    known = Stretches(frames[there])
    usable = np.searchsorted(dates[there + ROWS - 1 + AHEAD], before)  # stretches early enough for each query
    found = []
    for part in range(0, len(before), SIDE_BY_SIDE):
        own = slice(part, part + SIDE_BY_SIDE)
        bound = queries.coarse[own] @ known.coarse.T + queries.rest[own, None] * known.rest
        hopeful = (bound >= least[own, None] - SLACK) & (np.arange(len(there)) < usable[own, None])
        for query in np.flatnonzero(hopeful.any(1)):
            places = np.flatnonzero(hopeful[query])
            likeness = known.unit[places] @ queries.unit[part + query]
            for _ in range(k):
                best = likeness.argmax()  # of equal ones the earliest
                if likeness[best] < max(least[part + query], -2):
                    break
                found.append((part + query, there[places[best]] + ROWS - 1, likeness[best]))
                likeness[np.abs(there[places] - there[places[best]]) < ROWS] = -np.inf
    return found


MATCHES = "symbol string, match_symbol string, match_date date, similarity double, next_change double"


def _search(series: pd.DataFrame, asked: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best matches of each query among the series of one shard."""
    rows = []
    if len(series) and len(asked):
        queries, before = Stretches(np.stack(asked["closes"])), asked["first_date"].to_numpy("datetime64[D]")
        least = np.full((len(asked), k), -np.inf)  # of each query's best so far
        for symbol, own in series.sort_values(["symbol", "date"]).groupby("symbol"):
            closes, dates = own["close"].to_numpy(), own["date"].to_numpy("datetime64[D]")
            for query, row, likeness in best_matches(closes, dates, queries, before, least.min(1), k):
                worst = least[query].argmin()
                least[query, worst] = max(least[query, worst], likeness)
                with np.errstate(all="ignore"):
                    change = closes[row + AHEAD] / closes[row] - 1
                rows.append((asked["symbol"].iloc[query], symbol, dates[row].item(), likeness, change if np.isfinite(change) else None))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in MATCHES.split(", ")])


def similar_windows(bars: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` earlier stretches most like each symbol's latest 60 closes, and what came next.

    A stretch is 60 consecutive bars of one symbol with finite closes that are
    not all equal.  Matches share no bar, and everything up to the fifth bar
    after them lies before the latest stretch.  Returns symbol, rank,
    match_symbol, match_date (the match's last bar), similarity (correlation),
    next_change (of the close over the following five bars, null if not finite).
    """
    newest = Window.partitionBy("symbol").orderBy(F.desc("date"))
    series = bars.select("symbol", "date", "close")
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    queries = materialize(
        series.withColumn("back", F.row_number().over(newest)).where(F.col("back") <= ROWS)
        .groupBy("symbol").agg(F.min("date").alias("first_date"),
                               F.transform(F.array_sort(F.collect_list(F.struct("date", "close"))), lambda x: x["close"]).alias("closes"))
        .where((F.size("closes") == ROWS) & F.forall("closes", finite) & (F.array_min("closes") != F.array_max("closes"))))
    n_symbols = series.select("symbol").distinct().count()
    shards, blocks = (max(1, -(-n // most)) for n, most in ((n_symbols, SHARD_SYMBOLS), (queries.count(), BLOCK_QUERIES)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("symbol"), F.lit(n)).cast("int")
    dealt = series.select("*", part(shards).alias("shard"), each(blocks).alias("block"))
    asked = queries.select("*", part(blocks).alias("block"), each(shards).alias("shard"))
    matches = (dealt.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
               .applyInPandas(lambda left, right: _search(left, right, k), MATCHES))
    best = Window.partitionBy("symbol").orderBy(F.desc("similarity"), "match_symbol", "match_date")
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("symbol", "rank", "match_symbol", "match_date", "similarity", "next_change"))
