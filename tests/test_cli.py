"""The command-line runner lists every job and runs one."""

from barflow.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_lists_jobs():
    jobs = available_jobs()
    for name in ("all_features", "morning_refresh", "stream_features", "feed_quality_report"):
        assert name in jobs
    assert "Tables" not in jobs and "feature_table" not in jobs


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "out")
    assert main(["symbol_universe", data_dir("sf0.01"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_daily_runs_go_on_from_the_store(spark, tmp_path):
    store, reports = str(tmp_path / "store"), []
    for day in ("2026-12-30", "2027-01-04", "2027-01-04"):
        out = str(tmp_path / f"run-{len(reports)}")
        assert main(["morning_refresh", data_dir("sf0.001"), out, "--store", store, "--as-of", day,
                     "--batch-time", f"{day}T07:00:00"]) == 0
        reports.append(sum(r.bars_added for r in spark.read.parquet(out).collect()))
    assert reports[0] > 0 and reports[1] > 0 and reports[2] == 0
    stored = spark.read.parquet(f"{store}/bars")
    assert stored.count() == sum(reports) == stored.select("symbol", "date").distinct().count()
    assert {str(r[0]) for r in stored.select("created_at").distinct().collect()} == {
        "2026-12-30 07:00:00", "2027-01-04 07:00:00"}


def test_pandas_steps_run_from_any_directory(tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    repo = Path(__file__).resolve().parents[1]
    script = (
        "import sys; sys.path.insert(0, %r)\n"
        "from barflow.session import build_session\n"
        "from barflow.plans import queries\n"
        "spark = build_session('local[2]', shuffle_partitions=2)\n"
        "print('ROWS', queries.forward_select(spark, %r).count())\n"
    ) % (str(repo), data_dir("sf0.001"))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True,
                         text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "ROWS" in out.stdout
