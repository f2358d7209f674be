"""Ingest and indicator jobs agree with their DuckDB statements."""

import pytest

from barflow.operators import indicators as ind
from barflow.operators import ingest as ing
from barflow.plans import queries as q
from tests.compare import duck, mismatches
from tests.conftest import data_dir

CASES = [
    ("symbol_universe", q.symbol_universe, q.SYMBOL_UNIVERSE_SQL, ["symbol"]),
    ("history_scan", q.history_scan, q.HISTORY_SCAN_SQL, ["delivery_id", "line_no"]),
    ("range_scan", q.range_scan, q.RANGE_SCAN_SQL, ["symbol", "date"]),
    ("scan_close_volume", q.scan_close_volume, q.SCAN_CLOSE_VOLUME_SQL, ["symbol", "date"]),
    ("scan_open_high_low", q.scan_open_high_low, q.SCAN_OPEN_HIGH_LOW_SQL, ["symbol", "date"]),
    ("scan_features", q.scan_features, q.SCAN_FEATURES_SQL, None),
    ("read_if_exists", q.read_if_exists_features, q.READ_IF_EXISTS_SQL, None),
    ("conform_bars", q.conform_bars, ing.CONFORM_BARS_SQL, ["delivery_id", "line_no"]),
    ("stamp_audit", q.stamp_audit, ing.STAMP_AUDIT_SQL, ["delivery_id", "line_no"]),
    ("new_rows", q.new_rows, ing.NEW_ROWS_SQL, ["delivery_id", "line_no"]),
    ("insert_ignore", q.insert_ignore, ing.INSERT_IGNORE_SQL, ["symbol", "date"]),
    ("next_fetch_window", q.next_fetch_window, ing.NEXT_FETCH_WINDOW_SQL, ["symbol"]),
    ("refresh_bars", q.refresh_bars, ing.REFRESH_BARS_SQL, ["symbol"]),
    ("initial_load", q.initial_load, ing.INITIAL_LOAD_SQL, ["symbol", "date"]),
    ("backfill_missing_symbols", q.backfill_missing_symbols, ing.BACKFILL_MISSING_SYMBOLS_SQL,
     ["symbol", "date"]),
    ("reset_symbols", q.reset_symbols, ing.RESET_SYMBOLS_SQL, ["symbol", "date"]),
    ("reload_symbols", q.reload_symbols, ing.RELOAD_SYMBOLS_SQL, ["symbol", "date"]),
    ("touch_on_update", q.touch_on_update, ing.TOUCH_ON_UPDATE_SQL, ["symbol", "date"]),
    ("apply_corrections", q.apply_corrections, ing.APPLY_CORRECTIONS_SQL, ["correction_id"]),
    ("all_features", q.all_features, ind.ALL_FEATURES_SQL, ["symbol", "date"]),
    ("ema", q.ema, ind.EMA_SQL, ["symbol", "date"]),
    ("macd", q.macd, ind.MACD_SQL, ["symbol", "date"]),
    ("sma", q.sma, ind.SMA_SQL, ["symbol", "date"]),
    ("rolling_std", q.rolling_std, ind.ROLLING_STD_SQL, ["symbol", "date"]),
    ("bollinger_bands", q.bollinger_bands, ind.BOLLINGER_BANDS_SQL, ["symbol", "date"]),
    ("volume_change", q.volume_change, ind.VOLUME_CHANGE_SQL, ["symbol", "date"]),
    ("rsi", q.rsi, ind.RSI_SQL, ["symbol", "date"]),
    ("returns", q.returns, ind.RETURNS_SQL, ["symbol", "date"]),
    ("extended_features", q.extended_features, ind.EXTENDED_FEATURES_SQL, ["symbol", "date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, job, sql, key):
    tables = data_dir(scale)
    problems = mismatches(job(spark, tables), duck(tables), sql, key)
    assert not problems, problems
