"""Feature jobs over the current version of every bar, per (ticker, interval).

The de-duplication and the feature windows share one shuffle: bars are
clustered by series once, and both the latest-version aggregate and the
window functions reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.config import prepare_session
from barwatch.operators import bars as B
from barwatch.operators import features as FE
from barwatch.sources.tables import load_table

SERIES = ["ticker", "interval"]
OUT = ["ticker", "interval", "ts", "close", "volume", "rolling_avg_close", "volatility", "pct_change", "volume_zscore"]

# The same results as SQL for DuckDB, used by the tests. ``cur`` is the current version of each bar with NaN closes as NULL.
CURRENT_BARS_CTE = """
WITH cur AS (
  SELECT ticker, interval, ts, CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close, volume
  FROM bars
  QUALIFY row_number() OVER (PARTITION BY ticker, interval, ts ORDER BY fetched_at DESC) = 1
),
w AS (
  SELECT *,
    count(close) OVER f5 AS n5, avg(close) OVER f5 AS m5, stddev_samp(close) OVER f5 AS s5,
    count(volume) OVER f20 AS n20, avg(volume) OVER f20 AS m20, stddev_samp(volume) OVER f20 AS s20,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker, interval ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_now,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker, interval ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_prev
  FROM cur
  WINDOW f5 AS (PARTITION BY ticker, interval ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         f20 AS (PARTITION BY ticker, interval ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
s AS (
  SELECT *,
    CASE WHEN n5 = 5 THEN m5 END AS mean_strict,
    CASE WHEN n5 = 5 THEN s5 END AS std_strict,
    c_now / nullif(c_prev, 0) - 1 AS pct_strict,
    CASE WHEN n20 = 20 THEN (volume - m20) / nullif(s20, 0) END AS z_strict,
    m5 AS mean_lenient,
    coalesce(s5, 0) AS std_lenient,
    coalesce(c_now / nullif(c_prev, 0) - 1, 0) AS pct_lenient,
    coalesce((volume - m20) / nullif(coalesce(s20, 1), 0), 0) AS z_lenient
  FROM w
)
"""

FEATURES_STRICT_SQL = CURRENT_BARS_CTE + """
SELECT ticker, interval, ts, close, volume, mean_strict AS rolling_avg_close, std_strict AS volatility,
       pct_strict AS pct_change, z_strict AS volume_zscore
FROM s
WHERE close IS NOT NULL AND volume IS NOT NULL AND mean_strict IS NOT NULL AND std_strict IS NOT NULL
  AND pct_strict IS NOT NULL AND z_strict IS NOT NULL
"""

FEATURES_LENIENT_SQL = CURRENT_BARS_CTE + """
SELECT ticker, interval, ts, close, volume, mean_lenient AS rolling_avg_close, std_lenient AS volatility,
       pct_lenient AS pct_change, z_lenient AS volume_zscore
FROM s
"""


def _single_sql(column: str) -> str:
    return CURRENT_BARS_CTE + f"SELECT ticker, interval, ts, {column} AS value FROM s"


ROLLING_MEAN_STRICT_SQL = _single_sql("mean_strict")
ROLLING_STD_STRICT_SQL = _single_sql("std_strict")
PCT_CHANGE_STRICT_SQL = _single_sql("pct_strict")
VOLUME_ZSCORE_STRICT_SQL = _single_sql("z_strict")
ROLLING_MEAN_LENIENT_SQL = _single_sql("mean_lenient")
ROLLING_STD_LENIENT_SQL = _single_sql("std_lenient")
PCT_CHANGE_LENIENT_SQL = _single_sql("pct_lenient")
VOLUME_ZSCORE_LENIENT_SQL = _single_sql("z_lenient")


def current_bars(spark: SparkSession, tables_dir: str, interval: str | None = None) -> DataFrame:
    """Current version of each bar, clustered by series, NaN closes as NULL."""
    prepare_session(spark)
    bars = load_table(spark, tables_dir, "bars").select(*B.BAR_KEY, "close", "volume", "fetched_at")
    if interval is not None:
        bars = bars.where(bars["interval"] == interval)
    bars = bars.repartition(*SERIES)
    latest = B.latest_version_slim(bars)
    return B.prices_nan_to_null(latest, ["close"])


def features_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training features per series; only rows whose frames are complete."""
    return FE.features_strict(current_bars(spark, tables_dir), SERIES).select(*OUT)


def features_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring features per series over partial frames; every bar kept."""
    return FE.features_lenient(current_bars(spark, tables_dir), SERIES).select(*OUT)


def _single(spark: SparkSession, tables_dir: str, recipe) -> DataFrame:
    return FE.single_feature(current_bars(spark, tables_dir), recipe, SERIES)


def rolling_mean_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 5-bar mean of close, missing until five closes exist."""
    return _single(spark, tables_dir, FE.rolling_mean_strict_col)


def rolling_std_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 5-bar sample deviation of close, missing until five closes exist."""
    return _single(spark, tables_dir, FE.rolling_std_strict_col)


def pct_change_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional change from the previous close, carrying closes over gaps."""
    return _single(spark, tables_dir, FE.pct_change_strict_col)


def volume_zscore_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume z-score over the trailing 20 bars, missing until twenty volumes exist."""
    return _single(spark, tables_dir, FE.volume_zscore_strict_col)


def rolling_mean_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of up to five trailing closes."""
    return _single(spark, tables_dir, FE.rolling_mean_lenient_col)


def rolling_std_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample deviation of up to five trailing closes; 0 with fewer than two."""
    return _single(spark, tables_dir, FE.rolling_std_lenient_col)


def pct_change_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional change of close with missing values set to 0."""
    return _single(spark, tables_dir, FE.pct_change_lenient_col)


def volume_zscore_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume z-score over up to 20 trailing bars; 0 on the first bar and on constant volume."""
    return _single(spark, tables_dir, FE.volume_zscore_lenient_col)
