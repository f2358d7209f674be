"""Per-symbol state machines used by the streaming jobs.

Each function works on one symbol's rows of one micro-batch (already in
arrival order) plus the symbol's saved state, and returns the rows to emit
and the new state.  They are plain NumPy/pandas so that Spark can run them
inside ``applyInPandasWithState`` for every symbol in parallel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

EMA_SPANS = (10, 12, 26)
SMA_ROWS = 20


def accept_newer(dates: np.ndarray, last_accepted) -> np.ndarray:
    """Mask of rows whose date is later than every date accepted before them.

    ``dates`` is in arrival order.  A rejected row never moves the maximum,
    so a row is accepted exactly when it beats the running maximum of the
    saved date and all earlier rows of the batch.
    """
    if len(dates) == 0:
        return np.zeros(0, dtype=bool)
    values = dates.astype("datetime64[D]").astype("int64")
    start = np.int64(np.iinfo(np.int64).min) if last_accepted is None else np.int64(
        np.datetime64(last_accepted, "D").astype("int64"))
    prior = np.maximum.accumulate(np.concatenate([[start], values[:-1]]))
    return values > prior


def continue_features(rows: pd.DataFrame, state: dict) -> tuple[pd.DataFrame, dict]:
    """Indicators for accepted rows in date order, continuing from ``state``.

    ``state`` holds the three EMAs (None before the first usable close),
    the last ``SMA_ROWS - 1`` closes (None for a missing one) and the last
    volume; it is exactly what the row-based windows need to carry on.
    """
    close = rows["close"].to_numpy("float64", na_value=np.nan)
    out = rows[["symbol", "date", "close", "volume"]].copy()

    emas = {}
    for span in EMA_SPANS:
        name = f"ema_{span}"
        saved = (state.get("emas") or {}).get(name)
        # The saved value stands before the new closes as the one they go on from.
        series = pd.Series(np.append(np.nan if saved is None else saved, close))
        out[name] = series.ewm(span=span, adjust=False, ignore_na=True).mean().to_numpy()[1:]
        emas[name] = _or_none(out[name].iloc[-1])
    out["macd"] = out["ema_12"] - out["ema_26"]

    recent = np.array([np.nan if x is None else x for x in state.get("recent") or []], "float64")
    known = np.concatenate([recent, close])
    frames = sliding_window_view(np.concatenate([np.full(SMA_ROWS, np.nan), known]), SMA_ROWS)[len(recent) + 1:]
    there = ~np.isnan(frames)
    count = there.sum(1)
    mean = np.where(there, frames, 0).sum(1) / np.where(count, count, np.nan)
    squares = np.where(there, frames - mean[:, None], 0) ** 2
    out["sma_20"], out["std_20"] = mean, np.sqrt(squares.sum(1) / np.where(count > 1, count - 1, np.nan))
    out["upper_band"], out["lower_band"] = mean + 2 * out["std_20"], mean - 2 * out["std_20"]

    volume = pd.array(rows["volume"], dtype="Int64")
    before = pd.array([state.get("last_volume") if state.get("has_prev") else None, *volume[:-1]], dtype="Int64")
    change = (volume - before).to_numpy("float64", na_value=np.nan)
    base = before.to_numpy("float64", na_value=np.nan)
    out["prev_volume"] = before
    out["volume_change_perc"] = change / np.where(base == 0, np.nan, base) * 100.0
    return out, {"emas": emas, "recent": [_or_none(x) for x in known[-(SMA_ROWS - 1):]],
                 "last_volume": None if pd.isna(volume[-1]) else int(volume[-1]), "has_prev": True}


def _or_none(x: float) -> float | None:
    return None if np.isnan(x) else float(x)
