"""Readers, the symbol universe and sinks."""

from barflow.sources.sinks import append_rows, materialize, replace_table, write_new_table
from barflow.sources.tables import (
    read_bars, read_corrections, read_feature_table, read_feed, read_if_exists, read_predictions,
    read_stored_features, read_table, read_watchlists, table_path,
)
from barflow.sources.universe import (
    bounded_broadcast, listed_symbols, read_ticker_map, scope_to_symbols, symbol_universe,
)

__all__ = [
    "append_rows", "materialize", "replace_table", "write_new_table", "read_bars", "read_corrections",
    "read_feature_table",
    "read_feed", "read_if_exists", "read_predictions", "read_stored_features",
    "read_table", "read_watchlists", "table_path", "bounded_broadcast",
    "listed_symbols", "read_ticker_map", "scope_to_symbols", "symbol_universe",
]
