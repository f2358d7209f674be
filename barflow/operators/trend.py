"""Forecasts from a smoothed price level and trend.

Level and trend follow the closes by a linear rule: each close moves the pair
by fixed weights.  So the pair after many closes, and every prediction on the
way, is a fixed matrix times the pair before and the closes themselves.  These
matrices are made once per choice of weights; a series then takes one product
per block of rows for all choices together, instead of a step per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.operators.forecast import HORIZONS

SPANS = (1, 3, 10, 26, 60)
BLOCK = 64
FORECASTS = "symbol string, horizon int, level_span int, trend_span int, rmse double, forecast double"


class TrendSmoother:
    """Smooths one series with several pairs of weights at once."""

    def __init__(self, spans: Sequence[tuple[int, int]], block: int = BLOCK):
        level, trend = (2 / (np.array(s) + 1) for s in zip(*spans))
        # What one close does: (level, trend) -> step @ (level, trend) + push * close.
        step = np.array([[1 - level, 1 - level], [-trend * level, 1 - trend * level]]).transpose(2, 0, 1)
        push = np.stack([level, trend * level], 1)
        self.block = block
        self.powers = [np.broadcast_to(np.eye(2), step.shape)]
        for _ in range(block):
            self.powers.append(step @ self.powers[-1])
        self.powers = np.stack(self.powers, 1)  # choice, rows passed, 2, 2
        self.pushed = np.einsum("cnij,cj->cni", self.powers, push)  # what a close has done after further rows
        ahead = self.pushed.sum(2)  # level plus trend is the next prediction
        rows = np.arange(block)
        back = rows[:, None] - rows - 1
        self.responses = np.where(back >= 0, ahead[:, np.maximum(back, 0)], 0.0)  # choice, predicted row, earlier row

    def run(self, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The level and trend after the last close, and the squared errors' sum, of each choice."""
        state = np.stack([np.full(len(self.powers), closes[0]), np.zeros(len(self.powers))], 1)
        squares = np.zeros(len(self.powers))
        for begin in range(1, len(closes), self.block):
            own = closes[begin:begin + self.block]
            n = len(own)
            predicted = np.einsum("cnij,cj->cn", self.powers[:, :n], state) + self.responses[:, :n, :n] @ own
            squares += ((own - predicted) ** 2).sum(1)
            state = np.einsum("cij,cj->ci", self.powers[:, n], state) + np.einsum("cni,n->ci", self.pushed[:, :n], own[::-1])
        return state, squares


def trend_forecast(bars: DataFrame, spans: Sequence[int] = SPANS, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Per symbol, the next closes from its smoothed level and trend.

    Of all pairs of spans, the one that predicted the symbol's past closes best
    counts; of equally good ones, that with the shorter level span, then the
    shorter trend span.  Closes that are null or not finite are left out.  A
    task holds one symbol's closes at a time, at most one a trading day.
    Returns symbol, horizon, level_span, trend_span, rmse (null for a single
    close), forecast.
    """
    pairs = list(product(sorted(spans), repeat=2))

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        closes = series.sort_values("date")["close"].to_numpy()
        # Counted from the first close, so that equal closes are predicted without rounding.
        state, squares = TrendSmoother(pairs).run(closes - closes[0])
        best = int(squares.argmin())
        rmse = float(np.sqrt(squares[best] / (len(closes) - 1))) if len(closes) > 1 else None
        return pd.DataFrame([(series["symbol"].iloc[0], h, *pairs[best], rmse, closes[0] + state[best] @ (1, h)) for h in horizons],
                            columns=[c.split()[0] for c in FORECASTS.split(", ")])

    return (bars.where(F.abs("close") < float("inf")).select("symbol", "date", "close")
            .groupBy("symbol").applyInPandas(forecast, FORECASTS))
