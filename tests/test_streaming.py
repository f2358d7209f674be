"""Streaming jobs: equal to their batch counterparts, across stops and restarts."""

import datetime as dt
import math
import tempfile

import pytest

from barflow import schemas
from barflow.operators import indicators as ind
from barflow.plans import queries as q
from barflow.streaming import jobs as sj
from barflow.streaming.scores import FORECAST_SCORES_SQL, score_forecasts
from tests.compare import duck, mismatches
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_features_equals_batch(spark, scale):
    tables = data_dir(scale)
    problems = mismatches(q.stream_features(spark, tables), duck(tables), ind.ALL_FEATURES_SQL,
                          ["symbol", "date"])
    assert not problems, problems


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_ingest_matches_sql(spark, scale):
    tables = data_dir(scale)
    problems = mismatches(q.stream_bars_ingest(spark, tables), duck(tables),
                          sj.STREAM_BARS_INGEST_SQL, ["symbol", "date"])
    assert not problems, problems


@pytest.mark.parametrize("job,table,sql", [
    (q.stream_features, "daily_bars", ind.ALL_FEATURES_SQL),
    (q.stream_bars_ingest, "feed", sj.STREAM_BARS_INGEST_SQL)], ids=["features", "ingest"])
def test_streams_do_not_depend_on_files(spark, tmp_path, job, table, sql):
    tables = data_dir("sf0.001")
    spark.read.parquet(f"{tables}/{table}.parquet").repartition(100).write.parquet(str(tmp_path / f"{table}.parquet"))
    problems = mismatches(job(spark, str(tmp_path)), duck(tables), sql, ["symbol", "date"])
    assert not problems, problems


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_scores_match_sql(spark, scale):
    tables = data_dir(scale)
    scores = q.stream_forecast_scores(spark, tables)
    problems = mismatches(scores, duck(tables), FORECAST_SCORES_SQL, ["prediction_id"])
    assert not problems and scores.count() > 100, problems


@pytest.mark.parametrize("ahead", ["predictions", "feed"])
def test_forecast_scores_do_not_depend_on_batches(spark, tmp_path, ahead):
    tables, times = data_dir("sf0.001"), {"predictions": "created_at", "feed": "fetched_at"}
    cuts = ["1990-01-01", "2026-12-24", "2026-12-30", "2030-01-01"]

    def land(table, part):
        rows = spark.read.parquet(f"{tables}/{table}.parquet")
        own = rows.where(f"{times[table]} >= timestamp_ntz'{cuts[part]}' AND {times[table]} < timestamp_ntz'{cuts[part + 1]}'")
        own.coalesce(1).write.parquet(str(tmp_path / table / str(part)))

    def run():
        made, landed = (spark.readStream.schema(schemas.TABLE_SCHEMAS[t]).option("maxFilesPerTrigger", 1)
                        .parquet(str(tmp_path / t / "*")) for t in times)
        return score_forecasts(made, landed, str(tmp_path / "scores"), str(tmp_path / "checkpoint"))

    # One table is a part ahead of the other, and the stream is stopped after every part.
    other = next(t for t in times if t != ahead)
    land(ahead, 0)
    land(other, 0)
    land(ahead, 1)
    run()
    for part in (1, 2):
        land(other, part)
        if part == 1:
            land(ahead, 2)
        scores = run()
    problems = mismatches(scores, duck(tables), FORECAST_SCORES_SQL, ["prediction_id"])
    assert not problems, problems


def _bars(symbol, start, closes, created):
    out = []
    for i, c in enumerate(closes):
        out.append((symbol, start + dt.timedelta(days=i), c, c, c, c,
                    None if i == 3 else 100 + i, created, created))
    return out


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_stream_features_restart(spark):
    # Made-up bars landing in three files; the third file also repeats an
    # already-seen date, which the stream must drop.
    t1, t2, t3 = (dt.datetime(2027, 1, d, 7) for d in (1, 2, 3))
    nan = float("nan")
    part1 = _bars("AAA", dt.date(2026, 1, 1), [10.0, 11.0, None, 12.0, nan, 13.0], t1)
    part2 = _bars("AAA", dt.date(2026, 1, 7), [14.0, 13.5, 15.0], t2) + _bars(
        "BBB", dt.date(2026, 1, 1), [5.0, 6.0], t2)
    part3 = _bars("AAA", dt.date(2026, 1, 10), [16.0] * 25, t3) + _bars(
        "BBB", dt.date(2026, 1, 2), [99.0], t3)
    land = tempfile.mkdtemp(prefix="landed-")
    work = tempfile.mkdtemp(prefix="stream-")
    for n, part in enumerate([part1, part2]):
        spark.createDataFrame(part, schemas.BARS).coalesce(1).write.parquet(f"{land}/b{n}")
    glob = f"{land}/*"

    def run():
        stream = spark.readStream.schema(schemas.BARS).option("maxFilesPerTrigger", 1).parquet(glob)
        return sj.run_to_table(sj.stream_features(stream), f"{work}/out", f"{work}/ckpt")

    first = run().count()
    spark.createDataFrame(part3, schemas.BARS).coalesce(1).write.parquet(f"{land}/b2")
    got = {(r.symbol, r.date): r for r in run().collect()}
    assert first == 11
    accepted = [r for r in part1 + part2 + part3 if not (r[0] == "BBB" and r[2] == 99.0)]
    expected = ind.all_features(spark.createDataFrame(accepted, schemas.BARS)).collect()
    assert len(got) == len(expected) == len(accepted)
    for e in expected:
        g = got[(e.symbol, e.date)]
        for col in schemas.FEATURE_COLUMNS[2:]:
            assert _same(g[col], e[col]), (e.symbol, e.date, col, g[col], e[col])


def test_stream_ingest_restart_and_batch_boundaries(spark):
    # Made-up vendor lines: overlapping polls, a repeat, a late bar and case/space noise.
    def line(did, no, sym, day, close, fetched):
        return (did, no, sym, dt.datetime(2026, 3, day), close, close, close, close, 100,
                0.0, 0.0, dt.datetime(2026, 3, fetched, 7))
    files = [
        [line(1, 0, "abc", 2, 10.0, 3), line(1, 1, "ABC", 3, 11.0, 3), line(2, 0, "XYZ", 2, 5.0, 3)],
        [line(3, 0, " Abc ", 3, 11.5, 4), line(3, 1, "ABC", 4, 12.0, 4), line(3, 2, "ABC", 4, 12.0, 4),
         line(4, 0, "xyz", 3, float("nan"), 4)],
        [line(5, 0, "ABC", 2, 9.0, 5), line(5, 1, "ABC", 5, 13.0, 5), line(6, 0, "XYZ", 4, 6.0, 5)],
    ]
    expected = {("ABC", dt.date(2026, 3, 2)): (1, 0), ("ABC", dt.date(2026, 3, 3)): (1, 1),
                ("ABC", dt.date(2026, 3, 4)): (3, 1), ("ABC", dt.date(2026, 3, 5)): (5, 1),
                ("XYZ", dt.date(2026, 3, 2)): (2, 0), ("XYZ", dt.date(2026, 3, 3)): (4, 0),
                ("XYZ", dt.date(2026, 3, 4)): (6, 0)}
    land = tempfile.mkdtemp(prefix="landed-")
    work = tempfile.mkdtemp(prefix="stream-")

    def run():
        stream = (spark.readStream.schema(schemas.FEED).option("maxFilesPerTrigger", 1)
                  .parquet(f"{land}/*"))
        return sj.run_to_table(sj.stream_bars_ingest(stream), f"{work}/out", f"{work}/ckpt")

    spark.createDataFrame(files[0], schemas.FEED).coalesce(1).write.parquet(f"{land}/f0")
    run()
    for n in (1, 2):
        spark.createDataFrame(files[n], schemas.FEED).coalesce(1).write.parquet(f"{land}/f{n}")
    rows = run().collect()
    got = {(r.symbol, r.date): (r.delivery_id, r.line_no) for r in rows}
    assert len(rows) == len(expected) and got == expected
    nan_row = [r for r in rows if (r.symbol, r.date) == ("XYZ", dt.date(2026, 3, 3))][0]
    assert math.isnan(nan_row.close)
    assert all(r.created_at is not None and r.created_at == r.last_modified_at for r in rows)
