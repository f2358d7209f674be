"""Population stability index (PSI) of recent rows against earlier rows.

Per group, the most recent ``recent_rows`` rows (by row, not by day) are
the current sample and every earlier row is the baseline.  Ten equal-width
bins span the baseline's [min, max]; values outside fall into the end bins.
Shares are floored at 1e-6 so empty bins stay finite, and
``psi = sum((cur - base) * ln(cur / base))``.

Plan: one shuffle on the group.  Row numbers mark the current rows, each
row is unpivoted into one row per value column, and every later window and
aggregation is keyed by (group, column, ...), which the group's hash
partitioning already satisfies.  No value list is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.functions import nan_to_null

FLOOR = 1e-6


def psi_by_group(df: DataFrame, group: Sequence[str], order: str, values: Sequence[str],
                 recent_rows: int = 60, bins: int = 10) -> DataFrame:
    """Long-format PSI per group and value column: the last ``recent_rows``
    rows of each group (by ``order``) against all earlier rows.

    Returns ``*group, feature, baseline_rows, current_rows, psi``; ``psi`` is
    NULL when a side has no value or the baseline has a single value.
    """
    group = list(group)
    newest_first = Window.partitionBy(*group).orderBy(F.col(order).desc())
    marked = (df.select(*group, order, *[nan_to_null(F.col(v).cast("double")).alias(v) for v in values])
              .withColumn("__current", F.row_number().over(newest_first) <= recent_rows))
    return _psi(marked, group, values, bins)


def psi_between(baseline: DataFrame, current: DataFrame, group: Sequence[str],
                values: Sequence[str], bins: int = 10) -> DataFrame:
    """PSI of two samples, e.g. training rows against serving rows, per group.

    Bins come from the baseline's range per group and column, exactly as in
    :func:`psi_by_group`.
    """
    group = list(group)
    cols = [*group, *[nan_to_null(F.col(v).cast("double")).alias(v) for v in values]]
    marked = (baseline.select(*cols).withColumn("__current", F.lit(False))
              .unionByName(current.select(*cols).withColumn("__current", F.lit(True))))
    return _psi(marked, group, values, bins)


def _psi(marked: DataFrame, group: list[str], values: Sequence[str], bins: int) -> DataFrame:
    """PSI from rows flagged ``__current`` (True) or baseline (False).

    A bin empty on both sides adds exactly 0, so only observed bins are
    summed.  Every step is keyed by (group, column, ...), so a frame already
    hash-partitioned by the group is never shuffled again.
    """
    keys = [*group, "feature"]
    cells = F.array(*[F.struct(F.lit(v).alias("feature"), F.col(v).alias("v")) for v in values])
    long = (marked.select(*group, "__current", F.explode(cells).alias("__e"))
            .select(*group, "__current", "__e.feature", "__e.v"))
    current, value = F.col("__current"), F.col("v")
    per_feature = Window.partitionBy(*keys)
    baseline = F.when(~current, value)
    long = long.withColumns({"__lo": F.min(baseline).over(per_feature),
                             "__hi": F.max(baseline).over(per_feature)})
    lo, hi = F.col("__lo"), F.col("__hi")
    raw_bin = F.floor(F.try_divide(bins * (value - lo), hi - lo))
    # greatest/least skip NULLs, so a missing value must be kept out explicitly.
    bin_ = F.when(value.isNotNull() & (hi > lo), F.least(F.greatest(raw_bin, F.lit(0)), F.lit(bins - 1)))
    per_bin = long.groupBy(*keys, bin_.alias("bin")).agg(
        F.count_if(~current & value.isNotNull()).alias("cb"),
        F.count_if(current & value.isNotNull()).alias("cc"),
        F.max(hi > lo).alias("spread"))
    totals = Window.partitionBy(*keys)
    per_bin = per_bin.withColumns({"nb": F.sum("cb").over(totals), "nc": F.sum("cc").over(totals)})
    # A side with no values makes psi NULL below; try_divide keeps ANSI mode
    # from raising on its zero total before that.
    b = F.greatest(F.try_divide(F.col("cb"), F.col("nb")), F.lit(FLOOR))
    c = F.greatest(F.try_divide(F.col("cc"), F.col("nc")), F.lit(FLOOR))
    term = F.when(F.col("bin").isNotNull(), (c - b) * F.log(c / b))
    out = per_bin.groupBy(*keys).agg(
        F.first("nb").alias("baseline_rows"), F.first("nc").alias("current_rows"),
        F.sum(term).alias("total"), F.max("spread").alias("spread"))
    valid = ((F.col("baseline_rows") > 0) & (F.col("current_rows") > 0)
             & F.coalesce(F.col("spread"), F.lit(False)))
    return out.select(*keys, F.col("baseline_rows").cast("long"), F.col("current_rows").cast("long"),
                      F.when(valid, F.col("total")).alias("psi"))


def data_drift(bars: DataFrame, recent_rows: int = 60) -> DataFrame:
    """PSI of each symbol's daily volume: last ``recent_rows`` bars vs. earlier."""
    return (psi_by_group(bars, ["symbol"], "date", ["volume"], recent_rows)
            .select("symbol", "baseline_rows", "current_rows", "psi"))


def feature_drift_report(features: DataFrame, columns: Sequence[str], recent_rows: int = 60) -> DataFrame:
    """PSI of every indicator column per symbol."""
    return (psi_by_group(features, ["symbol"], "date", columns, recent_rows)
            .select("symbol", "feature", "psi"))


# --- DuckDB statements of the drift reports (used by the tests) -----------------

def psi_sql(source_sql: str, value_columns: list[str], recent_rows: int = 60) -> str:
    """PSI per symbol and value column of ``source_sql`` (symbol, date, values)."""
    unpivot = " UNION ALL ".join(
        f"SELECT symbol, date, '{c}' AS feature, CASE WHEN (CAST(CAST({c} AS DOUBLE) AS VARCHAR) IN ('nan', '-nan')) THEN NULL "
        f"ELSE CAST({c} AS DOUBLE) END AS v FROM src" for c in value_columns)
    return f"""
WITH src AS ({source_sql}),
long AS ({unpivot}),
marked AS (SELECT *, row_number() OVER (PARTITION BY symbol, feature ORDER BY date DESC)
                     <= {recent_rows} AS cur FROM long),
stats AS (SELECT symbol, feature, count(v) FILTER (WHERE NOT cur) AS nb,
                 count(v) FILTER (WHERE cur) AS nc, min(v) FILTER (WHERE NOT cur) AS lo,
                 max(v) FILTER (WHERE NOT cur) AS hi
          FROM marked GROUP BY ALL),
binned AS (SELECT m.symbol, m.feature, m.cur,
                  least(greatest(floor(10 * (m.v - s.lo) / (s.hi - s.lo)), 0), 9) AS bin
           FROM marked m JOIN stats s USING (symbol, feature)
           WHERE m.v IS NOT NULL AND s.hi > s.lo),
counts AS (SELECT symbol, feature, bin, count(*) FILTER (WHERE NOT cur) AS cb,
                  count(*) FILTER (WHERE cur) AS cc FROM binned GROUP BY ALL),
grid AS (SELECT symbol, feature, unnest(range(10)) AS bin FROM stats WHERE nb > 0 AND nc > 0),
terms AS (SELECT g.symbol, g.feature,
                 greatest(coalesce(k.cc, 0) / s.nc, 1e-6) AS c,
                 greatest(coalesce(k.cb, 0) / s.nb, 1e-6) AS p
          FROM grid g JOIN stats s USING (symbol, feature)
          LEFT JOIN counts k USING (symbol, feature, bin)),
totals AS (SELECT symbol, feature, sum((c - p) * ln(c / p)) AS total FROM terms GROUP BY ALL)
SELECT s.symbol, s.feature, s.nb AS baseline_rows, s.nc AS current_rows,
       CASE WHEN s.nb > 0 AND s.nc > 0 AND s.hi > s.lo THEN t.total END AS psi
FROM stats s LEFT JOIN totals t USING (symbol, feature)"""


DATA_DRIFT_SQL = f"""
SELECT symbol, baseline_rows, current_rows, psi
FROM ({psi_sql("SELECT symbol, date, volume FROM daily_bars", ["volume"])}) p"""


def feature_drift_report_sql(all_features_sql: str, columns: list[str]) -> str:
    """PSI per symbol and indicator column of ``all_features_sql``."""
    return f"SELECT symbol, feature, psi FROM ({psi_sql(all_features_sql, list(columns))}) p"
