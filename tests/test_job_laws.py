"""Write jobs: reruns add nothing, splits equal whole loads, refusals write nothing."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from barflow import schemas
from barflow.functions import nth_trading_day_after, trading_days_between
from barflow.operators import ingest
from barflow.plans import jobs
from barflow.plans import queries as q
from barflow.sources import listed_symbols, read_bars, read_feature_table, read_if_exists
from tests.conftest import data_dir

AS_OF = dt.date(2027, 1, 4)


def rows_of(df, cols=None):
    """Sorted rows, with NaN replaced by a marker so that equal rows compare equal."""
    cols = cols or df.columns

    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    return sorted((tuple(norm(v) for v in r) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((v is None, str(v)) for v in t))


@pytest.fixture(scope="module")
def tables(spark):
    return q.Tables(spark, data_dir("sf0.01"))


def test_refresh_rerun_adds_nothing(spark, tables, tmp_path):
    appended = str(tmp_path / "bars")
    listed = listed_symbols(tables.watchlists())
    first = jobs.refresh_bars(tables.bars(), tables.feed(), listed, appended, AS_OF).status
    added = {r.symbol: r.rows_added for r in first.collect()}
    assert sum(added.values()) > 0
    stored = read_bars(spark, [tables.path("daily_bars"), appended])
    assert stored.count() == tables.bars().count() + sum(added.values())
    again = jobs.refresh_bars(stored, tables.feed(), listed, appended, AS_OF).status.collect()
    assert all(r.rows_added == 0 for r in again)
    # Listed symbols the vendor never delivered stay unstored, so they stay 'Backfilled'.
    has_bars = {r.symbol for r in stored.select("symbol").distinct().collect()}
    assert all(r.status == ("Empty" if r.symbol in has_bars else "Backfilled") for r in again)
    keys = stored.groupBy("symbol", "date").count().where("count > 1").count()
    assert keys == 0


def test_insert_ignore_twice_adds_nothing(spark, tables, tmp_path):
    appended = str(tmp_path / "bars")
    first = jobs.insert_ignore(tables.bars(), tables.feed(), appended)
    assert first.count() > 0
    stored = read_bars(spark, [tables.path("daily_bars"), appended])
    assert jobs.insert_ignore(stored, tables.feed(), None).count() == 0


def test_initial_load_in_two_parts_equals_one_load(spark, tables, tmp_path):
    feed = tables.feed()
    listed = listed_symbols(tables.watchlists())
    whole = jobs.initial_load(feed, listed, None)
    cut = "2026-01-01 00:00:00"
    early = jobs.initial_load(feed.where(f"fetched_at < '{cut}'"), listed, str(tmp_path / "bars"))
    later = ingest.conform_bars(feed.where(f"fetched_at >= '{cut}'")).join(listed, "symbol", "left_semi")
    rest = ingest.insert_ignore(later, early).select(*ingest.KEY, *ingest.OHLCV)
    split = early.select(*ingest.KEY, *ingest.OHLCV).unionByName(rest)
    assert rows_of(split) == rows_of(whole, [*ingest.KEY, *ingest.OHLCV])


def test_strict_append_is_per_symbol(spark, tmp_path):
    # Made-up stored bar and batch: BBB repeats a key, CCC's is stored.
    stored = spark.createDataFrame(
        [("CCC", dt.date(2026, 1, 5), 1.0, 1.0, 1.0, 1.0, 5, dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 6))],
        schemas.BARS)
    day = [dt.date(2026, 1, d) for d in (5, 6)]
    batch = spark.createDataFrame(
        [(s, d, 2.0, 2.0, 2.0, 2.0, 6) for s, d in
         [("AAA", day[0]), ("AAA", day[1]), ("BBB", day[0]), ("BBB", day[0]), ("BBB", day[1]), ("CCC", day[0]), ("CCC", day[1])]],
        "symbol string, date date, open double, high double, low double, close double, volume long")
    target = str(tmp_path / "bars")
    first = jobs.append_strict(stored, batch, target, refusals=str(tmp_path / "refused"))
    assert {(r.symbol, r.date) for r in first.appended.collect()} == {("AAA", day[0]), ("AAA", day[1])}
    assert {tuple(r) for r in first.refused.collect()} == {("BBB", 1), ("CCC", 1)}
    assert {tuple(r)[:2] for r in spark.read.parquet(str(tmp_path / "refused")).collect()} == {("BBB", 1), ("CCC", 1)}
    again = jobs.append_strict(stored.unionByName(read_bars(spark, target)), batch, target)
    assert again.appended.count() == 0 and read_bars(spark, target).count() == 2


def test_refresh_after_a_cut_short_append_adds_the_rest(spark, tables, tmp_path):
    listed, as_of = listed_symbols(tables.watchlists()), dt.date(2027, 1, 4)
    whole, cut = str(tmp_path / "whole"), tmp_path / "cut"
    full = rows_of(jobs.refresh_bars(tables.bars(), tables.feed(), listed, whole, as_of).added)
    # As after a crash while files were made visible: every other file is there.
    cut.mkdir()
    for file in sorted((tmp_path / "whole").glob("part-*"))[::2]:
        (cut / file.name).write_bytes(file.read_bytes())
    stored = read_bars(spark, [tables.path("daily_bars"), str(cut)])
    rerun = jobs.refresh_bars(stored, tables.feed(), listed, None, as_of).added
    assert rows_of(rerun.unionByName(read_bars(spark, str(cut)))) == full


def test_read_if_exists(spark, tmp_path):
    missing = read_if_exists(spark, str(tmp_path / "nothing"), schemas.STORED_FEATURES)
    assert missing.count() == 0 and missing.schema == schemas.STORED_FEATURES
    broken = tmp_path / "broken"
    broken.mkdir()
    # A made-up file with bytes that are not Parquet, standing for a corrupt table.
    (broken / "part-0.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Exception) as err:
        read_if_exists(spark, str(broken), schemas.STORED_FEATURES).collect()
    assert not isinstance(err.value, AnalysisException) or "PATH_NOT_FOUND" not in str(err.value)


def test_update_features_creates_then_appends_nothing(spark, tables, tmp_path):
    target = str(tmp_path / "features")
    listed = listed_symbols(tables.watchlists())
    first = jobs.update_features(tables.bars(), None, listed, target)
    assert first.count() == read_if_exists(spark, target, schemas.FEATURES).count() > 0
    stored = read_if_exists(spark, target, schemas.FEATURES)
    assert jobs.update_features(tables.bars(), stored, listed, target).count() == 0


def test_morning_refresh_second_run_adds_nothing(spark, tmp_path):
    tables_dir = data_dir("sf0.01")
    t = q.Tables(spark, tables_dir)
    bars_append, feats_append = str(tmp_path / "bars"), str(tmp_path / "features")
    # The same layout twice: a second run, or a restart, rewrites the dataset in place.
    layout = [jobs.MorningTables([t.path("daily_bars"), bars_append], bars_append,
                                 [t.path("stored_features"), feats_append], feats_append,
                                 str(tmp_path / "dataset"))] * 2

    def read_b(paths):
        return read_if_exists(spark, list(paths), schemas.BARS)

    first = jobs.morning_refresh(spark, layout[0], t.feed(), t.watchlists(), AS_OF).collect()
    second = jobs.morning_refresh(spark, layout[1], t.feed(), t.watchlists(), AS_OF).collect()
    assert sum(r.bars_added for r in first) > 0 and sum(r.features_added for r in first) > 0
    assert all(r.bars_added == 0 and r.features_added == 0 for r in second)
    stored = {r.symbol for r in read_b([t.path("daily_bars"), bars_append]).collect()}
    assert all(r.status == "Empty" for r in second if r.symbol in stored)
    assert {r.symbol: r.dataset_rows for r in first} == {r.symbol: r.dataset_rows for r in second}


def _trading(d):
    return d.weekday() < 5 and (d.month, d.day) not in {(1, 1), (7, 4), (12, 25)}


def test_calendar_against_day_by_day_count(spark):
    pairs = []
    start = dt.date(1999, 12, 20)
    for i in range(0, 800, 7):
        a = start + dt.timedelta(days=i)
        for gap in (1, 2, 3, 4, 6, 9, 15, 40, 400):
            pairs.append((a, a + dt.timedelta(days=gap)))
    df = spark.createDataFrame(pairs, "a date, b date").select(
        "a", "b", trading_days_between("a", "b").alias("n"),
        *[nth_trading_day_after("a", h).alias(f"t{h}") for h in range(1, 6)])
    for r in df.collect():
        days = [r.a + dt.timedelta(days=k) for k in range(1, (r.b - r.a).days)]
        assert r.n == sum(_trading(d) for d in days), (r.a, r.b)
        after = [r.a + dt.timedelta(days=k) for k in range(1, 30)]
        nxt = [d for d in after if _trading(d)]
        assert [r[f"t{h}"] for h in range(1, 6)] == nxt[:5]


def test_audit_stamps_do_not_depend_on_the_session_time_zone(spark, tables):
    stamp = dt.datetime(2027, 1, 4, 7, 0, 0)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = ingest.stamp_audit(ingest.conform_bars(tables.feed()), stamp).select(
                "created_at", "last_modified_at", "date").first()
            assert row.created_at == stamp and row.last_modified_at == stamp, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("job", ["incremental", "append_new"])
def test_feature_appends_rerun_to_nothing(spark, tables, tmp_path, job):
    from barflow.operators.indicators import all_features
    target = str(tmp_path / "features")
    legacy = tables.path("stored_features")
    if job == "incremental":
        first = jobs.incremental_features(tables.bars(), tables.features(), target)
    else:
        first = jobs.append_new_features(all_features(tables.bars()), tables.features(), target)
    assert first.count() > 0
    stored = read_feature_table(spark, [legacy], [target])
    if job == "incremental":
        again = jobs.incremental_features(tables.bars(), stored, target)
    else:
        again = jobs.append_new_features(all_features(tables.bars()), stored, target)
    assert again.count() == 0
    assert read_if_exists(spark, target, schemas.FEATURES).count() == first.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_later_refreshes_read_only_what_is_new(spark, scale, tmp_path):
    from pyspark.sql import functions as F

    t = q.Tables(spark, data_dir(scale))
    listed, progress, grown = listed_symbols(t.watchlists()), str(tmp_path / "progress"), str(tmp_path / "bars")
    names = sorted(r.symbol for r in listed.collect())
    # The first run sees a part of the feed and of the lists; then one symbol's latest bars are taken back.
    before = t.feed().where("fetched_at < timestamp_ntz'2026-12-30 12:00:00'")
    jobs.refresh_bars(t.bars(), before, listed.where(~F.col("symbol").isin(names[::7])), grown, dt.date(2026, 12, 30),
                      progress=progress)
    stored = read_bars(spark, [t.path("daily_bars"), grown]).where("symbol <> 'XQZV' OR date < DATE'2026-12-01'")
    full = jobs.refresh_bars(stored, t.feed(), listed, None, AS_OF)
    short = jobs.refresh_bars(stored, t.feed(), listed, grown, AS_OF, progress=progress)
    assert rows_of(full.status) == rows_of(short.status)
    assert rows_of(full.added) == rows_of(short.added) and full.added.count() > 0

    again = jobs.refresh_bars(read_bars(spark, [t.path("daily_bars"), grown]), t.feed(), listed, None, AS_OF, progress=progress)
    assert again.added.count() == 0


def test_new_landings_filter_reaches_the_scan(spark):
    import contextlib
    import io

    feed = q.Tables(spark, data_dir("sf0.01")).feed()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ingest.conform_bars(feed.where(jobs.landed_since(feed, 100, AS_OF))).explain()
    assert "PushedFilters: [Or(GreaterThan(delivery_id,100),GreaterThanOrEqual(Date," in out.getvalue()


def test_ticker_case_and_spaces_do_not_matter(spark, tables):
    from pyspark.sql import functions as F

    from barflow.sources import symbol_universe
    watch = tables.watchlists()
    # The same lists typed differently: lower case with padding on every ticker.
    retyped = watch.withColumn("ticker", F.concat(F.lit("  "), F.lower("ticker"), F.lit(" ")))
    assert rows_of(symbol_universe(watch)) == rows_of(symbol_universe(retyped))
    feed = tables.feed()
    load = jobs.initial_load(feed, listed_symbols(watch), None)
    reload = jobs.initial_load(feed.withColumn("symbol", F.lower("symbol")), listed_symbols(retyped), None)
    assert rows_of(load) == rows_of(reload)
    history = q.scope_to_symbols(feed, listed_symbols(retyped))
    assert history.count() == q.history_scan(spark, data_dir("sf0.01")).count()


def test_quarantine_and_clean_account_for_every_line(spark, tables, tmp_path):
    from pyspark.sql import functions as F

    from barflow.operators import quality
    bad, clean = jobs.quarantine_and_clean(tables.feed(), str(tmp_path / "bad"), str(tmp_path / "clean"))
    conformed = ingest.conform_bars(tables.feed())
    good = conformed.join(bad.select("delivery_id", "line_no"), ["delivery_id", "line_no"], "left_anti")
    assert bad.count() + good.count() == conformed.count()
    assert clean.count() == good.select("symbol", "date").distinct().count()
    assert clean.where(quality.broken_rule().isNotNull()).count() == 0
    assert bad.groupBy("delivery_id", "line_no").count().where(F.col("count") > 1).count() == 0


def test_assemble_dataset_writes_its_missing_report(spark, tables, tmp_path):
    listed = listed_symbols(tables.watchlists())
    dataset, missing = jobs.assemble_dataset(tables.bars(), tables.features(), listed,
                                             str(tmp_path / "ds"), str(tmp_path / "missing"))
    assert spark.read.parquet(str(tmp_path / "missing")).count() == missing.count() > 0
    present = {r.symbol for r in dataset.select("symbol").distinct().collect()}
    assert not present & {r.symbol for r in missing.collect()}


def test_rewritten_bar_tables_are_date_ordered_within_files(spark, tables, tmp_path):
    import pyarrow.parquet as pq

    target = tmp_path / "bars"
    jobs.reset_symbols(tables.bars(), ["XQZV"], str(target), [tables.path("daily_bars")])
    files = sorted(target.glob("*.parquet"))
    assert files
    for f in files:
        dates = pq.read_table(f, columns=["date"]).column("date").to_pylist()
        assert dates == sorted(dates)


def test_reload_queues_features_for_rebuild(spark, tables, tmp_path):
    queue = str(tmp_path / "queue")
    out = jobs.reload_symbols(tables.bars(), tables.feed(), [" xqzv "], str(tmp_path / "bars"), queue,
                              [tables.path("daily_bars")])
    assert [r.symbol for r in spark.read.parquet(queue).collect()] == ["XQZV"]
    others = tables.bars().where("symbol <> 'XQZV'")
    assert rows_of(out.where("symbol <> 'XQZV'")) == rows_of(others)


def test_corrections_rebuild_only_affected_symbols(spark, tables, tmp_path):
    from barflow.functions import canonical_symbol

    result = jobs.apply_corrections(tables.bars(), tables.corrections(), tables.features(),
                                    str(tmp_path / "bars"), str(tmp_path / "features"),
                                    sources=[tables.path("daily_bars"), tables.path("stored_features")])
    affected = {r.symbol for r in ingest.winning_corrections(tables.corrections(), tables.bars()).collect()}
    assert affected
    table = spark.read.parquet(str(tmp_path / "features"))
    kept = table.where(~canonical_symbol("symbol").isin(sorted(affected)))
    legacy = tables.features().where(~canonical_symbol("symbol").isin(sorted(affected)))
    assert kept.count() == legacy.count()
    rebuilt = table.where(canonical_symbol("symbol").isin(sorted(affected)))
    assert rebuilt.count() == result.rebuilt.count()
    assert rows_of(result.corrected.select("symbol", "date", "created_at")) == rows_of(
        tables.bars().select("symbol", "date", "created_at"))
