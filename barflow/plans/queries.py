"""One entry point per named job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the Parquet tables ``feed``,
``daily_bars``, ``stored_features``, ``bar_corrections``, ``predictions``
and ``watchlists``.  Jobs that write get a new folder under the session's
checkpoint root for this run; the given tables are only read.  Every
function returns the job's result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow import schemas
from barflow.functions import canonical_symbol
from barflow.operators import correlation, datasets, drift, forecast, indicators, ingest, periods, pooled, quality, revisions, shifts, similar, trend
from barflow.plans import jobs
from barflow.session import new_work_dir
from barflow.sources import (
    listed_symbols, materialize, read_bars, read_corrections, read_feature_table, read_feed, read_if_exists,
    read_predictions,
    read_watchlists, scope_to_symbols, table_path,
)
from barflow.sources import symbol_universe as universe_of

AS_OF = dt.date(2027, 1, 4)
BATCH_TS = dt.datetime(2027, 1, 4, 7, 0, 0)
RANGE = (dt.date(2026, 6, 1), dt.date(2026, 7, 1))
RELOAD = ["XQZV"]
STRICT_BATCH_DAY = dt.date(2027, 1, 4)


class Tables:
    """Lazy readers for the tables in one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark, self.dir = spark, tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("feed"))

    def bars(self) -> DataFrame:
        return read_bars(self.spark, self.path("daily_bars"))

    def features(self) -> DataFrame:
        return read_if_exists(self.spark, self.path("stored_features"), schemas.STORED_FEATURES)

    def corrections(self) -> DataFrame:
        return read_corrections(self.spark, self.path("bar_corrections"))

    def predictions(self) -> DataFrame:
        return read_predictions(self.spark, self.path("predictions"))

    def watchlists(self) -> DataFrame:
        return read_watchlists(self.spark, self.path("watchlists"))

    def listed(self) -> DataFrame:
        return listed_symbols(self.watchlists())


# --- sources -------------------------------------------------------------------

def symbol_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols of all watchlists, with how many lists and entries hold each."""
    return universe_of(Tables(spark, tables_dir).watchlists())


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed vendor lines of the listed symbols, as delivered."""
    t = Tables(spark, tables_dir)
    return scope_to_symbols(t.feed(), t.listed())


def range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars dated in [2026-06-01, 2026-07-01)."""
    start, end = RANGE
    return Tables(spark, tables_dir).bars().where((F.col("date") >= start) & (F.col("date") < end))


def scan_close_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, close and volume of the listed symbols' stored bars (the feature input)."""
    t = Tables(spark, tables_dir)
    return scope_to_symbols(t.bars(), t.listed()).select("symbol", "date", "close", "volume")


def scan_open_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, open, high and low of the listed symbols' stored bars (the dataset input)."""
    t = Tables(spark, tables_dir)
    return scope_to_symbols(t.bars(), t.listed()).select("symbol", "date", "open", "high", "low")


def scan_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored feature rows of the listed symbols, types unchanged."""
    t = Tables(spark, tables_dir)
    return (scope_to_symbols(t.features(), t.listed())
            .withColumn("symbol", canonical_symbol("symbol")))


def read_if_exists_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored feature table, or an empty one of its schema when it is missing."""
    t = Tables(spark, tables_dir)
    return read_if_exists(spark, t.path("stored_features"), schemas.STORED_FEATURES)


def conform_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor lines as bar rows: canonical symbol, trading date, lower-case OHLCV."""
    return ingest.conform_bars(Tables(spark, tables_dir).feed())


def stamp_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor lines as bar rows stamped with one batch timestamp."""
    rows = ingest.conform_bars(Tables(spark, tables_dir).feed())
    return ingest.stamp_audit(rows, BATCH_TS).select(
        "delivery_id", "line_no", "symbol", "date", *ingest.OHLCV, "created_at", "last_modified_at")


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vendor lines whose (symbol, date) is not stored yet."""
    t = Tables(spark, tables_dir)
    return ingest.new_rows(ingest.conform_bars(t.feed()), t.bars()).select(
        "delivery_id", "line_no", "symbol", "date", *ingest.OHLCV)


def next_fetch_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed symbol, the date window the next refresh fetches."""
    t = Tables(spark, tables_dir)
    return ingest.next_fetch_window(t.bars(), t.listed(), AS_OF)


def join_bars_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars joined to stored feature rows on symbol and date."""
    t = Tables(spark, tables_dir)
    return datasets.join_bars_features(t.bars(), t.features())


# --- indicators ------------------------------------------------------------------

def all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMA 10/12/26, MACD, Bollinger Bands and volume change of every stored bar."""
    return indicators.all_features(Tables(spark, tables_dir).bars())


def ema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMA of the close over 10 rows per symbol."""
    bars = Tables(spark, tables_dir).bars().select("symbol", "date", "close")
    return indicators.ema(bars, "close", 10).select("symbol", "date", "close", "ema_10")


def macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EMA 12, EMA 26 and the MACD line per stored bar."""
    bars = Tables(spark, tables_dir).bars().select("symbol", "date", "close")
    return indicators.macd(bars).select("symbol", "date", "ema_12", "ema_26", "macd")


def sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean close over the last 20 rows per symbol."""
    bars = Tables(spark, tables_dir).bars().select("symbol", "date", "close")
    return indicators.sma(bars, 20).select("symbol", "date", "sma_20")


def rolling_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of the close over the last 20 rows per symbol."""
    bars = Tables(spark, tables_dir).bars().select("symbol", "date", "close")
    return indicators.rolling_std(bars, 20).select("symbol", "date", "std_20")


def bollinger_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20-row mean of close plus and minus two sample deviations."""
    bars = Tables(spark, tables_dir).bars().select("symbol", "date", "close")
    return indicators.bollinger_bands(bars).select(
        "symbol", "date", "sma_20", "std_20", "upper_band", "lower_band")


def volume_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous row's volume and the percent change from it."""
    bars = Tables(spark, tables_dir).bars().select("symbol", "date", "volume")
    return indicators.volume_change(bars).select(
        "symbol", "date", "volume", "prev_volume", "volume_change_perc")


def rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wilder's 14-row RSI of the close per symbol."""
    bars = Tables(spark, tables_dir).bars().select("symbol", "date", "close")
    return indicators.rsi(bars, 14).select("symbol", "date", "close", "rsi_14")


def returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row simple return of the close per symbol."""
    bars = Tables(spark, tables_dir).bars().select("symbol", "date", "close")
    return indicators.returns(bars, 1).select("symbol", "date", "close", "ret_1")


def extended_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All indicators plus RSI 14 and the one-row return."""
    return indicators.extended_features(Tables(spark, tables_dir).bars())


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's newest bar with its current indicators."""
    return datasets.latest_snapshot(indicators.all_features(Tables(spark, tables_dir).bars()))


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of every indicator: each symbol's last 60 rows against earlier rows."""
    feats = indicators.all_features(Tables(spark, tables_dir).bars())
    return drift.feature_drift_report(feats, schemas.INDICATOR_COLUMNS)


def data_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PSI of daily volume: each symbol's last 60 bars against earlier bars."""
    return drift.data_drift(Tables(spark, tables_dir).bars())


def windowed_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding 60-close inputs and 5-close targets per symbol and date."""
    return datasets.windowed_dataset(Tables(spark, tables_dir).bars().select("symbol", "date", "close"))


def latest_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's 60 newest bars, ranked from the newest."""
    return datasets.latest_window(Tables(spark, tables_dir).bars())


# --- ingest jobs (write) --------------------------------------------------------

def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the bar table from every landed response of the listed symbols."""
    t = Tables(spark, tables_dir)
    return jobs.initial_load(t.feed(), t.listed(), new_work_dir(spark, "bars"), BATCH_TS)


def refresh_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends each listed symbol's new bars and reports a status per symbol."""
    t = Tables(spark, tables_dir)
    appended = new_work_dir(spark, "bars-append")
    return jobs.refresh_bars(t.bars(), t.feed(), t.listed(), appended, AS_OF, BATCH_TS).status


def backfill_missing_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the whole landed history of listed symbols with no stored bars."""
    t = Tables(spark, tables_dir)
    return jobs.backfill_missing_symbols(t.bars(), t.feed(), t.listed(),
                                         new_work_dir(spark, "bars-append"), BATCH_TS)


def insert_ignore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts landed bars whose key is not stored; the first arrival wins."""
    t = Tables(spark, tables_dir)
    return jobs.insert_ignore(t.bars(), t.feed(), new_work_dir(spark, "bars-append"), BATCH_TS)


def append_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends each symbol's batch fetched on the run day, unless one of its keys conflicts."""
    t = Tables(spark, tables_dir)
    batch = ingest.conform_bars(t.feed()).where(F.to_date("fetched_at") == F.lit(STRICT_BATCH_DAY))
    return jobs.append_strict(t.bars(), batch, new_work_dir(spark, "bars-append"), BATCH_TS,
                              new_work_dir(spark, "refused-appends")).appended


def reset_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table without the chosen symbols, written to a new location."""
    t = Tables(spark, tables_dir)
    return jobs.reset_symbols(t.bars(), RELOAD, new_work_dir(spark, "bars"), [t.path("daily_bars")])


def reload_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reloads chosen symbols' whole landed history (latest copies), others untouched."""
    t = Tables(spark, tables_dir)
    return jobs.reload_symbols(t.bars(), t.feed(), RELOAD, new_work_dir(spark, "bars"),
                               new_work_dir(spark, "rebuild-queue"), [t.path("daily_bars")], BATCH_TS)


def touch_on_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bar table after applying pending restatements, with audit times."""
    t = Tables(spark, tables_dir)
    out = ingest.touch_on_update(t.bars(), t.corrections(), BATCH_TS)
    return jobs.publish(out, new_work_dir(spark, "bars"))


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges restatements into the bars and reports each correction's fate."""
    t = Tables(spark, tables_dir)
    result = jobs.apply_corrections(t.bars(), t.corrections(), t.features(),
                                    new_work_dir(spark, "bars"), new_work_dir(spark, "features"),
                                    BATCH_TS, [t.path("daily_bars"), t.path("stored_features")])
    return result.outcomes


def rebuild_symbol_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full feature history of every symbol whose bars were corrected."""
    t = Tables(spark, tables_dir)
    bars, corrections = t.bars(), t.corrections()
    wins = materialize(ingest.winning_corrections(corrections, bars))
    corrected = ingest.touch_on_update(bars, corrections, BATCH_TS, wins)
    return jobs.rebuild_features(corrected, wins, t.features(), new_work_dir(spark, "features"),
                                 [t.path("stored_features")])


def repair_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds bars the daily refresh missed and takes over later restatements."""
    t = Tables(spark, tables_dir)
    return jobs.repair_history(t.bars(), t.feed(), t.features(), new_work_dir(spark, "bars"),
                               new_work_dir(spark, "features"), BATCH_TS, [t.path("daily_bars"), t.path("stored_features")])


# --- feature jobs (write) -----------------------------------------------------------

def update_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends listed symbols' feature rows for dates the feature table lacks."""
    t = Tables(spark, tables_dir)
    stored = read_feature_table(spark, [t.path("stored_features")])
    return jobs.update_features(t.bars(), stored, t.listed(), new_work_dir(spark, "features-append"))


def append_new_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends computed feature rows for dates the feature table lacks."""
    t = Tables(spark, tables_dir)
    stored = read_if_exists(spark, t.path("stored_features"), schemas.STORED_FEATURES)
    computed = indicators.all_features(t.bars())
    return jobs.append_new_features(computed, stored, new_work_dir(spark, "features-append"))


def incremental_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows newer than each symbol's latest stored feature date."""
    t = Tables(spark, tables_dir)
    return jobs.incremental_features(t.bars(), t.features(), new_work_dir(spark, "features-append"))


def assemble_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the model dataset: listed symbols' bars joined to feature rows."""
    t = Tables(spark, tables_dir)
    dataset, _ = jobs.assemble_dataset(t.bars(), t.features(), t.listed(), new_work_dir(spark, "dataset"),
                                       new_work_dir(spark, "dataset-missing"))
    return dataset


def dataset_missing_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed symbols absent from the model dataset, with the reason."""
    t = Tables(spark, tables_dir)
    _, missing = jobs.assemble_dataset(t.bars(), t.features(), t.listed(), None)
    return missing


def morning_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshes bars, appends features and rebuilds the dataset; reports each step."""
    t = Tables(spark, tables_dir)
    bars_append = new_work_dir(spark, "bars-append")
    features_append = new_work_dir(spark, "features-append")
    tables = jobs.MorningTables(
        bars=[t.path("daily_bars"), bars_append], bars_append=bars_append,
        features=[t.path("stored_features"), features_append], features_append=features_append,
        dataset=new_work_dir(spark, "dataset"))

    return jobs.morning_refresh(spark, tables, t.feed(), t.watchlists(), AS_OF, BATCH_TS)


def daily_run(spark: SparkSession, tables_dir: str, store: str, as_of: dt.date, batch_ts: dt.datetime) -> DataFrame:
    """The morning refresh of one day, continuing from what earlier runs left in ``store``.

    New bars and features are appended in that folder, beside the dataset, and
    read again by the next run, which reads no more of the feed than it must; the
    tables in ``tables_dir`` are only read.
    """
    t = Tables(spark, tables_dir)
    bars, features = f"{store}/bars", f"{store}/features"
    tables = jobs.MorningTables(bars=[t.path("daily_bars"), bars], bars_append=bars,
                                features=[t.path("stored_features"), features], features_append=features,
                                dataset=f"{store}/dataset", progress=f"{store}/progress")
    return jobs.morning_refresh(spark, tables, t.feed(), t.watchlists(), as_of, batch_ts)


def dedupe_stored_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct legacy feature rows with how often each was stored."""
    t = Tables(spark, tables_dir)
    return jobs.dedupe_stored_features(t.features(), new_work_dir(spark, "features"),
                                       [t.path("stored_features")])


# --- quality ----------------------------------------------------------------------

def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol counts of defective stored bars."""
    return quality.quality_report(Tables(spark, tables_dir).bars())


def profile_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol row count, date span, and mean, deviation and quartiles of close."""
    return quality.profile_bars(Tables(spark, tables_dir).bars())


def approx_close_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of close per symbol."""
    return quality.approx_close_quantiles(Tables(spark, tables_dir).bars())


def approx_symbol_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: feed rows and an approximate count of symbols delivered."""
    return quality.approx_symbol_counts(ingest.conform_bars(Tables(spark, tables_dir).feed()))


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good vendor lines only, first arrival per (symbol, date)."""
    return quality.clean_bars(ingest.conform_bars(Tables(spark, tables_dir).feed()))


def quarantine_bad_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes bad vendor lines (with the first rule broken) and the clean set."""
    bad, _ = jobs.quarantine_and_clean(Tables(spark, tables_dir).feed(),
                                       new_work_dir(spark, "quarantine"), new_work_dir(spark, "clean-bars"))
    return bad


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol feed health: responses, repeated, conflicting and late keys."""
    return quality.feed_quality_report(Tables(spark, tables_dir).feed())


def corporate_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividends and stock splits reported by the vendor, per (symbol, date)."""
    return quality.corporate_actions(Tables(spark, tables_dir).feed())


def conflicting_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed keys whose copies disagree, with first and latest values."""
    return quality.conflicting_copies(ingest.conform_bars(Tables(spark, tables_dir).feed()))


def bar_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every set of values the vendor gave for a bar, with the times it was current."""
    return revisions.bar_versions(ingest.conform_bars(Tables(spark, tables_dir).feed()))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored bars that follow their previous bar with trading days missing."""
    return quality.gap_report(Tables(spark, tables_dir).bars())


def missed_late_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars the incremental refresh can never pick up."""
    t = Tables(spark, tables_dir)
    return quality.missed_late_bars(ingest.conform_bars(t.feed()), t.bars())


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored date: symbols with a bar and with a usable close."""
    return quality.daily_coverage(Tables(spark, tables_dir).bars())


def feature_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed symbol: how far stored features trail stored bars."""
    t = Tables(spark, tables_dir)
    return quality.feature_lag_report(t.bars(), t.features(), t.listed())


def stale_feature_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored feature rows that no longer match a recomputation."""
    t = Tables(spark, tables_dir)
    return quality.stale_feature_rows(t.features(), indicators.all_features(t.bars()))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which symbols are listed, delivered, stored and featured."""
    t = Tables(spark, tables_dir)
    return quality.symbol_coverage(t.watchlists(), t.feed(), t.bars(), t.features())


# --- forecasts and models -----------------------------------------------------------

def linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and horizon: least squares of the close h rows ahead on today's close."""
    return forecast.linear_forecast(Tables(spark, tables_dir).bars())


FORECAST_COLUMNS = ["close", "ema_10", "ema_26", "sma_20", "std_20", "rsi_14", "volume_change_perc"]


def linear_forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares forecasts of the close 1-5 rows ahead from several indicators."""
    feats = indicators.extended_features(Tables(spark, tables_dir).bars())
    return forecast.linear_forecast_on(feats, FORECAST_COLUMNS)


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling-origin backtest of the linear forecast over the last 20 origins."""
    return forecast.walk_forward_backtest(Tables(spark, tables_dir).bars())


def next_five_day_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes linear forecasts for the next five trading days per listed symbol."""
    t = Tables(spark, tables_dir)
    return jobs.next_five_day_forecast(t.bars(), t.listed(), new_work_dir(spark, "dashboard-forecasts"))


def forecast_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored forecast (latest rerun) beside its actual close and error."""
    t = Tables(spark, tables_dir)
    return forecast.forecast_actuals(t.predictions(), t.bars())


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of stored forecasts per model, symbol and horizon."""
    t = Tables(spark, tables_dir)
    return forecast.prediction_errors(forecast.scored_predictions(t.predictions(), t.bars()))


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores models per symbol and stores the best one as a row."""
    t = Tables(spark, tables_dir)
    scored = forecast.scored_predictions(t.predictions(), t.bars())
    return jobs.store_best_models(scored, new_work_dir(spark, "best-models"))


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recent against earlier forecast error per symbol and model."""
    t = Tables(spark, tables_dir)
    return forecast.model_drift(forecast.scored_predictions(t.predictions(), t.bars()))


def retrain_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes retrain decisions from forecast-error drift or volume drift."""
    t = Tables(spark, tables_dir)
    drift_ = forecast.model_drift(forecast.scored_predictions(t.predictions(), t.bars()))
    flags = forecast.retrain_flags(drift_, drift.data_drift(t.bars()))
    return jobs.publish(flags, new_work_dir(spark, "retrain-flags"))


def dashboard_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed symbol: the last 60 closes and the best model's latest forecasts."""
    t = Tables(spark, tables_dir)
    listed = t.listed()
    bars = t.bars().withColumn("symbol", canonical_symbol("symbol")).join(listed, "symbol", "left_semi")
    actual = datasets.latest_rows(bars.select("symbol", "date", "close"), 60).select(
        "symbol", "date", F.lit("actual").alias("kind"), F.col("close").alias("value"),
        F.lit(None).cast("string").alias("model_name"))
    runs = forecast.latest_predictions(t.predictions())
    best = forecast.select_best_model(forecast.scored_predictions(None, t.bars(), runs))
    fc = (forecast.best_model_forecasts(None, best, runs).join(listed, "symbol", "left_semi")
          .select("symbol", F.col("target_date").alias("date"), F.lit("forecast").alias("kind"),
                  F.col("predicted_close").alias("value"), "model_name"))
    return actual.unionByName(fc)


def forward_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol, greedy choice of indicators for a linear next-day close model."""
    feats = indicators.extended_features(Tables(spark, tables_dir).bars())
    candidates = [c for c in schemas.INDICATOR_COLUMNS if c != "prev_volume"] + ["rsi_14", "ret_1"]
    return forecast.forward_select(feats, candidates)


def retrain_and_deploy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refits drifted serving models and deploys the better one per symbol."""
    return _retrained(Tables(spark, tables_dir), new_work_dir(spark, "deployed-models"), new_work_dir(spark, "model-coefficients"))


def _retrained(t: Tables, deployed: str, coefficients: str) -> DataFrame:
    scored = forecast.scored_predictions(t.predictions(), t.bars())
    flags = forecast.retrain_flags(forecast.model_drift(scored), drift.data_drift(t.bars()))
    return jobs.retrain_and_deploy(scored, flags, t.bars(), deployed, coefficients)


def return_forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model, morning and horizon: did symbols with higher forecasts then rise more?"""
    t = Tables(spark, tables_dir)
    return forecast.return_forecast_skill(forecast.scored_predictions(t.predictions(), t.bars()), t.bars())


def trend_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next five closes from each symbol's smoothed level and trend."""
    return trend.trend_forecast(Tables(spark, tables_dir).bars())


def serve_deployed_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the next five closes per listed symbol, by the model that retraining deployed for it."""
    t = Tables(spark, tables_dir)
    deployed, coefficients = new_work_dir(spark, "deployed-models"), new_work_dir(spark, "model-coefficients")
    _retrained(t, deployed, coefficients)
    return jobs.serve_deployed_models(t.bars(), t.predictions(), t.listed(), deployed, coefficients,
                                      new_work_dir(spark, "dashboard-forecasts"))


def tune_window_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of every lookback and penalty of a regression on closing-price windows."""
    return jobs.tune_window_regression(Tables(spark, tables_dir).bars(), new_work_dir(spark, "window-settings"))


def forecast_inputs_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 60 closes each stored forecast could see on its day, and how many changed since."""
    t = Tables(spark, tables_dir)
    return revisions.forecast_inputs_as_known(t.predictions(), t.feed(), t.bars())


def watchlist_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of daily returns for every two symbols on the same watchlist."""
    t = Tables(spark, tables_dir)
    return correlation.watchlist_correlations(t.bars(), t.watchlists())


def change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of days between which a symbol's volume or volatility changed its level."""
    return shifts.change_points(Tables(spark, tables_dir).bars())


def pooled_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next five closes of every symbol by boosted trees trained on all symbols together."""
    return pooled.pooled_forecast(Tables(spark, tables_dir).bars(), new_work_dir(spark, "pooled-forecast"))


def profile_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, symbols and returns of every month, quarter and year, from one stored summary per day."""
    store = new_work_dir(spark, "day-summaries")
    return periods.profile_periods(periods.store_new_days(Tables(spark, tables_dir).bars(), store))


def similar_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each symbol's latest 60 closes, the most similar earlier stretches and what came next."""
    return similar.similar_windows(Tables(spark, tables_dir).bars())


def adjusted_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored closes adjusted for the dividends the vendor reported."""
    t = Tables(spark, tables_dir)
    return quality.adjusted_close(t.bars(), t.feed())


# --- streaming ------------------------------------------------------------------------

def stream_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming feature job over the stored bars landed in ``tables_dir``."""
    from barflow import streaming
    bars = streaming.read_landed(spark, table_path(tables_dir, "daily_bars"), schemas.BARS)
    work = new_work_dir(spark, "stream-features")
    return streaming.run_to_table(streaming.stream_features(bars), f"{work}/table", f"{work}/checkpoint")


def stream_bars_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming ingest over the vendor responses landed in ``tables_dir``."""
    from barflow import streaming
    from barflow.streaming.jobs import INGEST_COLUMNS
    feed = streaming.read_landed(spark, table_path(tables_dir, "feed"), schemas.FEED)
    work = new_work_dir(spark, "stream-bars")
    stored = streaming.run_to_table(streaming.stream_bars_ingest(feed), f"{work}/table", f"{work}/checkpoint")
    return stored.select(*INGEST_COLUMNS)


def stream_forecast_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score stored forecasts as the bars of their target days arrive."""
    from barflow import streaming
    from barflow.streaming.scores import score_forecasts
    made, landed = (streaming.read_landed(spark, table_path(tables_dir, name), schema)
                    for name, schema in (("predictions", schemas.PREDICTIONS), ("feed", schemas.FEED)))
    work = new_work_dir(spark, "forecast-scores")
    return score_forecasts(made, landed, f"{work}/table", f"{work}/checkpoint")


def stream_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, what the vendor feed brought, how much was defective and how much too late."""
    from barflow import streaming
    from barflow.streaming.health import monitor_feed
    work = new_work_dir(spark, "feed-health")
    feed = streaming.read_landed(spark, table_path(tables_dir, "feed"), schemas.FEED)
    return monitor_feed(feed, Tables(spark, tables_dir).feed(), f"{work}/table", f"{work}/checkpoint")


# --- DuckDB statements of the scans (used by the tests) ----------------------------

_LISTED_SQL = """
SELECT DISTINCT upper(trim(ticker)) FROM watchlists WHERE ticker IS NOT NULL AND trim(ticker) <> ''"""

SYMBOL_UNIVERSE_SQL = """
SELECT upper(trim(ticker)) AS symbol, count(DISTINCT list_name) AS lists, count(*) AS entries
FROM watchlists WHERE ticker IS NOT NULL AND trim(ticker) <> '' GROUP BY 1"""

HISTORY_SCAN_SQL = f"SELECT * FROM feed WHERE upper(trim(symbol)) IN ({_LISTED_SQL})"

RANGE_SCAN_SQL = """
SELECT * FROM daily_bars WHERE date >= DATE '2026-06-01' AND date < DATE '2026-07-01'"""

SCAN_CLOSE_VOLUME_SQL = f"""
SELECT symbol, date, close, volume FROM daily_bars WHERE upper(trim(symbol)) IN ({_LISTED_SQL})"""

SCAN_OPEN_HIGH_LOW_SQL = f"""
SELECT symbol, date, open, high, low FROM daily_bars WHERE upper(trim(symbol)) IN ({_LISTED_SQL})"""

SCAN_FEATURES_SQL = f"""
SELECT * REPLACE (upper(trim(symbol)) AS symbol) FROM stored_features
WHERE upper(trim(symbol)) IN ({_LISTED_SQL})"""

READ_IF_EXISTS_SQL = "SELECT * FROM stored_features"
