"""Dates on which a symbol's trading volume or volatility shifted to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.quality import broken_rule

#: Bars of a run at least.
LEAST_BARS = 20
#: Costs this close are equal but for rounding.
ROUNDING = 1e-12
RUNS = "symbol string, series string, start_date date, end_date date, bars long, level double"


def best_cuts(values: np.ndarray, penalty: float, least: int = LEAST_BARS) -> list[int]:
    """Where the runs of the cheapest segmentation begin.

    A run costs the squared distances from its mean, and each cut ``penalty``;
    of equally cheap segmentations the one with fewer cuts counts.  The best
    way to each place is built from the best ways to earlier ones.  An earlier
    place that is beaten, even before its last run is charged for a cut, can
    never win again once a run fits in between, and is dropped: so most places
    are compared with few others, and the result is still exact.
    """
    n = len(values)
    apart = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (apart, apart ** 2))
    cost, cuts, came_from = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = -penalty  # the first run follows no cut
    open_places, dropped_at = np.array([0]), np.full(n + 1, n + 1)
    for end in range(least, n + 1):
        if end >= 2 * least:
            open_places = np.append(open_places[dropped_at[open_places] > end], end - least)
        total = sums[end] - sums[open_places]
        spent = cost[open_places] + squares[end] - squares[open_places] - total ** 2 / (end - open_places)
        equal = np.flatnonzero(spent <= spent.min() + ROUNDING * squares[end])
        best = equal[cuts[open_places[equal]].argmin()]
        cost[end], came_from[end] = spent[best] + penalty, open_places[best]
        cuts[end] = cuts[open_places[best]] + 1
        beaten = open_places[spent > cost[end] + ROUNDING * squares[end]]
        dropped_at[beaten] = np.minimum(dropped_at[beaten], end + least)
    begins, place = [], n
    while place:
        place = int(came_from[place])
        begins.append(place)
    return begins[::-1]


def change_points(bars: DataFrame) -> DataFrame:
    """Runs of days between which a symbol's volume or volatility changed its level.

    Volume counts by its logarithm (bars without volume are left out) and
    volatility by that of high over low; bars that break a value rule are left
    out of both.  A run has 20 bars or more.  A cut must save more than twice
    the series' day-to-day variance times the logarithm of its length.  A task
    holds one series at a time, at most a value a trading day.

    Returns symbol, series ('volume' or 'volatility'), start_date, end_date,
    bars, level (the run's mean).
    """
    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("date")
        values, dates, n = series["value"].to_numpy(), series["date"].to_numpy(), len(series)
        noise = (np.diff(values) ** 2).mean() / 2 if n > 1 else 0.0
        begins = best_cuts(values, 2 * noise * np.log(n)) if n >= 2 * LEAST_BARS else [0]
        rows = [(series["symbol"].iloc[0], series["series"].iloc[0], dates[a], dates[b - 1], b - a, values[a:b].mean())
                for a, b in zip(begins, [*begins[1:], n])]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RUNS.split(", ")])

    finite = F.greatest("open", "high", "low", "close") < float("inf")
    both = F.array(F.struct(F.lit("volume").alias("series"), F.when(F.col("volume") > 0, F.ln("volume")).alias("value")),
                   F.struct(F.lit("volatility").alias("series"), F.ln(F.col("high") / F.col("low")).alias("value")))
    return (bars.where(broken_rule().isNull() & finite).select("symbol", "date", F.inline(both)).where("value IS NOT NULL")
            .groupBy("symbol", "series").applyInPandas(runs, RUNS))
