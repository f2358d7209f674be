"""DataFrame -> DataFrame transforms, one module per area.

- ``ingest``: vendor lines to bars, arrival rules, fetch windows, strict and
  insert-or-skip appends, corrections, resets and reloads.
- ``indicators``: EMA/MACD/RSI (JVM block scan), SMA, deviation, Bollinger
  Bands, volume change, returns.
- ``quality``: defect, profile, feed-health, gap, coverage and staleness
  reports, quarantine rules, corporate actions.
- ``drift``: population stability index by recent rows or between samples.
- ``datasets``: bars joined to features, sliding windows, snapshots.
- ``forecast``: least-squares forecasts, backtest, stored-forecast scoring,
  model choice and drift, feature selection.

Each module also holds DuckDB statements of what its jobs return, used by
the test suite.
"""
