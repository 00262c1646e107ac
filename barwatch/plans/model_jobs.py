"""Model jobs: training on daily history, scoring bars, and the tables built
from scores (history backfill, dashboard series and headline figures).

Training reads two years of daily bars of the watched tickers, derives strict
features per ticker, standardises them and grows the forest. The fitted model
is a few tens of thousands of numbers; it is saved as tables and broadcast to
every scoring task. A session fits a model once per input and parameter set
and reuses it, the way a service loads its model once.
"""

from __future__ import annotations

import hashlib
import logging
import os
import warnings
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.config import job_folder, prepare_session, run_folder, stored_version, workspace
from barwatch.models import forest as FO
from barwatch.models.scaler import scaled_vector, scaler_fit
from barwatch.operators import bars as B
from barwatch.operators import features as FE
from barwatch.plans.bar_jobs import history_fetch
from barwatch.plans.feature_jobs import current_bars
from barwatch.schemas import FEATURES
from barwatch.sources.model_store import model_load, model_save
from barwatch.sources.tables import load_table, table_path

log = logging.getLogger(__name__)

TRAIN_INTERVAL = "1d"
TRAIN_PERIOD = "2y"

TRAINED_COLUMNS = [
    "ticker", "ts", "close", "volume", "rolling_avg_close", "volatility", "pct_change", "volume_zscore",
    "anomaly", "anomaly_score", "is_anomaly",
]

STAGE_ROW_COUNTS_SQL = """
WITH t AS (SELECT max(ts) AS t FROM bars WHERE interval = '1d'),
cur AS (
  SELECT ticker, ts, CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close, volume
  FROM bars, t
  WHERE interval = '1d' AND ts > t.t - INTERVAL 2 YEAR AND ts <= t.t
    AND ticker IN (SELECT ticker FROM instruments WHERE watch)
  QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC) = 1
),
w AS (
  SELECT *,
    count(close) OVER f5 AS n5, avg(close) OVER f5 AS m5, stddev_samp(close) OVER f5 AS s5,
    count(volume) OVER f20 AS n20, avg(volume) OVER f20 AS m20, stddev_samp(volume) OVER f20 AS s20,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c_now,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS c_prev
  FROM cur
  WINDOW f5 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         f20 AS (PARTITION BY ticker ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
f AS (
  SELECT ticker, close, volume,
    CASE WHEN n5 = 5 THEN m5 END AS a, CASE WHEN n5 = 5 THEN s5 END AS b,
    c_now / nullif(c_prev, 0) - 1 AS c, CASE WHEN n20 = 20 THEN (volume - m20) / nullif(s20, 0) END AS d
  FROM w
)
SELECT 'fetched' AS stage, count(*) AS rows, count(DISTINCT ticker) AS tickers FROM cur
UNION ALL SELECT 'features', count(*), count(DISTINCT ticker) FROM f
UNION ALL SELECT 'complete', count(*), count(DISTINCT ticker) FROM f
  WHERE close IS NOT NULL AND volume IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
    AND c IS NOT NULL AND d IS NOT NULL
"""


@dataclass
class TrainingRun:
    model: FO.ForestModel
    rows: DataFrame
    counts: dict
    model_path: str
    scored: DataFrame


_FITTED: dict = {}


def _input_signature(spark: SparkSession, tables_dir: str) -> tuple:
    paths = [table_path(tables_dir, name) for name in ("bars", "instruments")]
    return tuple((path, stored_version(spark, path)) for path in paths)


def strict_training_rows(spark: SparkSession, tables_dir: str, period: str = TRAIN_PERIOD) -> DataFrame:
    """Watched daily bars in the period with strict features per ticker (no rows dropped)."""
    fetched = history_fetch(spark, tables_dir, TRAIN_INTERVAL, period)
    return FE.with_strict_features(fetched, keys=("ticker",))


def training_rows(spark: SparkSession, tables_dir: str, period: str = TRAIN_PERIOD) -> DataFrame:
    """The rows the model learns from: complete strict features only."""
    return FE.drop_incomplete(strict_training_rows(spark, tables_dir, period))


def grow_model(
    spark: SparkSession,
    tables_dir: str,
    n_trees: int = FO.DEFAULT_TREES,
    max_samples: int = FO.DEFAULT_SAMPLES,
    seed: int = FO.DEFAULT_SEED,
    contamination: float = FO.DEFAULT_CONTAMINATION,
    period: str = TRAIN_PERIOD,
) -> TrainingRun:
    """Fit scaler and forest on the daily history and score the training rows; the model has no cut-off yet."""
    prepare_session(spark)
    fitted_on = (_input_signature(spark, tables_dir), n_trees, max_samples, seed, contamination, period)
    # DataFrames of a fit end with their session, its tables do not.
    key = (spark.sparkContext.applicationId, fitted_on)
    if key in _FITTED:
        return _FITTED[key]
    workspace(spark)
    rows = training_rows(spark, tables_dir, period).checkpoint(eager=True)
    n = rows.count()
    if n < 2:
        raise ValueError(f"training needs at least two complete rows, got {n}")
    scaler = scaler_fit(rows, FEATURES)
    vectors = rows.select("ticker", "ts", scaled_vector(scaler).alias("x"))
    nodes, sample_size = FO.grow_forest(vectors, ["ticker", "ts"], "x", n_trees, max_samples, seed, n_rows=n)
    model = FO.ForestModel(
        scaler=scaler, nodes=nodes, n_trees=n_trees, sample_size=sample_size, seed=seed,
        contamination=contamination, bar_interval=TRAIN_INTERVAL,
    )
    scored = rows.withColumn("anomaly_score", FO.score_column(spark, model)).persist()
    path = job_folder(spark, "models", "daily", hashlib.sha256(repr(fitted_on).encode()).hexdigest()[:16])
    _FITTED[key] = TrainingRun(model, rows, {"rows_after_warmup": n}, path, scored)
    return _FITTED[key]


def fit_model(spark: SparkSession, tables_dir: str, period: str = TRAIN_PERIOD, **parameters) -> TrainingRun:
    """Fit scaler, forest and cut-off on the daily history; save the model tables.

    ``parameters`` are those of ``grow_model``.
    """
    run = grow_model(spark, tables_dir, period=period, **parameters)
    model, path = run.model, run.model_path
    if model.cutoff is not None and stored_version(spark, path):
        return run
    model.cutoff = FO.exact_cutoff(run.scored, "anomaly_score", model.contamination)
    model_save(spark, model, path)
    run.counts["rows_fetched"] = history_fetch(spark, tables_dir, TRAIN_INTERVAL, period).count()
    run.counts["rows_flagged"] = run.scored.where(F.col("anomaly_score") < F.lit(model.cutoff)).count()
    spark.createDataFrame([(k, int(v)) for k, v in run.counts.items()], "stage string, rows bigint").coalesce(1).write.mode(
        "overwrite"
    ).parquet(os.path.join(path, "training_log"))
    log.info("trained model: %s", run.counts)
    return run


def score_features(spark: SparkSession, df: DataFrame, model: FO.ForestModel, interval: str | None = None) -> DataFrame:
    """Add ``anomaly_score``, ``anomaly`` and ``is_anomaly`` to a table of raw features."""
    if interval is not None and model.bar_interval is not None and interval != model.bar_interval:
        message = f"model was fitted on {model.bar_interval} bars but scores {interval} bars"
        warnings.warn(message, stacklevel=2)
        log.warning(message)
    scored = df.withColumn("anomaly_score", FO.score_column(spark, model))
    return scored.withColumns(FO.verdict_columns(F.col("anomaly_score"), model.cutoff))


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the model on two years of watched daily bars; return the scored training rows."""
    run = fit_model(spark, tables_dir)
    return run.scored.withColumns(FO.verdict_columns(F.col("anomaly_score"), run.model.cutoff)).select(*TRAINED_COLUMNS)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and tickers fetched, after strict features, and after dropping incomplete rows."""
    strict = strict_training_rows(spark, tables_dir)
    stages = strict.select(
        "ticker",
        F.lit(1).alias("fetched"),
        F.when(
            F.col("close").isNotNull() & F.col("volume").isNotNull()
            & F.col("rolling_avg_close").isNotNull() & F.col("volatility").isNotNull()
            & F.col("pct_change").isNotNull() & F.col("volume_zscore").isNotNull(),
            F.lit(1),
        ).alias("complete"),
    )
    row = stages.agg(
        F.count("fetched").alias("fetched_rows"),
        F.count_distinct("ticker").alias("fetched_tickers"),
        F.count("complete").alias("complete_rows"),
        F.count_distinct(F.when(F.col("complete") == 1, F.col("ticker"))).alias("complete_tickers"),
    )
    return row.select(
        F.explode(
            F.array(
                F.struct(F.lit("fetched").alias("stage"), F.col("fetched_rows").alias("rows"), F.col("fetched_tickers").alias("tickers")),
                F.struct(F.lit("features").alias("stage"), F.col("fetched_rows").alias("rows"), F.col("fetched_tickers").alias("tickers")),
                F.struct(F.lit("complete").alias("stage"), F.col("complete_rows").alias("rows"), F.col("complete_tickers").alias("tickers")),
            )
        ).alias("s")
    ).select("s.stage", F.col("s.rows").cast("bigint").alias("rows"), F.col("s.tickers").cast("bigint").alias("tickers"))


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training rows' five features packed in model order."""
    rows = training_rows(spark, tables_dir)
    return rows.select("ticker", "ts", FE.feature_vector(rows, FEATURES).alias("features"))


def scaler_fit_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population deviation of each model feature over the training rows."""
    run = fit_model(spark, tables_dir)
    return run.model.scaler.to_frame(spark)


def lenient_features(spark: SparkSession, tables_dir: str, interval: str) -> DataFrame:
    """Lenient features of every ticker's current bars of one interval."""
    bars = current_bars(spark, tables_dir, interval)
    return FE.features_lenient(bars, ("ticker", "interval"))


def scaler_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily bar's lenient feature vector, standardised with the fitted scaler."""
    run = fit_model(spark, tables_dir)
    feats = lenient_features(spark, tables_dir, "1d")
    return feats.select("ticker", "ts", scaled_vector(run.model.scaler).alias("scaled"))


def forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted trees as node rows (heap-numbered; leaves have a NULL feature)."""
    run = fit_model(spark, tables_dir)
    return spark.read.schema(FO.NODE_SCHEMA).parquet(os.path.join(run.model_path, "nodes"))


def forest_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's cut-off: the interpolated 5th percentile of the training scores."""
    run = fit_model(spark, tables_dir)
    return spark.createDataFrame([(run.model.cutoff,)], "cutoff double")


def forest_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A cut-off from a quantile sketch of the training scores, worked out without the exact one."""
    run = grow_model(spark, tables_dir)
    cutoff = FO.approx_cutoff(run.scored, "anomaly_score", run.model.contamination)
    return spark.createDataFrame([(cutoff,)], "cutoff double")


def scored_interval(spark: SparkSession, tables_dir: str, interval: str) -> DataFrame:
    """Lenient features, score and verdict of every current bar of one interval."""
    run = fit_model(spark, tables_dir)
    feats = lenient_features(spark, tables_dir, interval)
    return score_features(spark, feats, run.model, interval)


def forest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every hourly bar's lenient features under the daily model."""
    return scored_interval(spark, tables_dir, "1h").select("ticker", "ts", "anomaly_score")


def forest_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for every hourly bar against the stored cut-off."""
    return scored_interval(spark, tables_dir, "1h").select("ticker", "ts", "anomaly_score", "anomaly", "is_anomaly")


HISTORY_COLUMNS = [
    "ticker", "ts", "close", "rolling_avg_close", "volatility", "pct_change", "volume_zscore",
    "anomaly_score", "anomaly", "is_anomaly",
]


def history_scoring(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Backfill verdicts for the whole daily history of every ticker.

    Writes a scored Parquet table laid out by ticker (one folder per ticker,
    rows sorted by time inside) to ``output``, which reruns replace, or to a
    new folder; the returned DataFrame reads that table back.
    """
    scored = scored_interval(spark, tables_dir, "1d").select(*HISTORY_COLUMNS)
    path = output or run_folder(spark, "scored", "daily_history")
    (
        scored.repartition("ticker")
        .sortWithinPartitions("ticker", "ts")
        .write.mode("overwrite")
        .partitionBy("ticker")
        .parquet(path)
    )
    # With the schema given, tickers that look like numbers stay text.
    return spark.read.schema(scored.schema).parquet(path).select(*HISTORY_COLUMNS)


def anomaly_rate_by_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, flagged rows and flagged share per ticker over the scored daily history."""
    scored = history_scoring(spark, tables_dir)
    return rate_by_ticker(scored)


def rate_by_ticker(scored: DataFrame) -> DataFrame:
    agg = scored.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("is_anomaly")).alias("flagged")
    )
    return agg.select(
        "ticker",
        F.col("total").cast("bigint").alias("total"),
        F.col("flagged").cast("bigint").alias("flagged"),
        F.try_divide(F.col("flagged") * F.lit(100.0), F.col("total").cast("double")).alias("rate_pct"),
    )


def dashboard_scored(spark: SparkSession, tables_dir: str, period: str = "6mo") -> DataFrame:
    """Daily bars of every ticker cut to the period, lenient features on the cut rows, scored."""
    run = fit_model(spark, tables_dir)
    prepare_session(spark)
    bars = load_table(spark, tables_dir, "bars")
    as_of = B.latest_ts(bars, "1d")
    cut = B.lookback_filter(bars.where(F.col("interval") == "1d"), period, as_of)
    current = B.prices_nan_to_null(B.latest_version(cut, by_series=True, values=["close", "volume"]), ["close"])
    feats = FE.features_lenient(current, ("ticker", "interval"))
    return score_features(spark, feats, run.model, "1d")


def dashboard_series(spark: SparkSession, tables_dir: str, period: str = "6mo") -> DataFrame:
    """Chart rows per ticker and date with the ticker's 5% score line for the period."""
    scored = dashboard_scored(spark, tables_dir, period)
    per_ticker = Window.partitionBy("ticker")
    return scored.select(
        "ticker",
        F.to_date("ts").alias("date"),
        "close",
        "rolling_avg_close",
        "anomaly_score",
        "is_anomaly",
        F.percentile(F.col("anomaly_score"), F.lit(0.05)).over(per_ticker).alias("score_line"),
    )


def headline_figures(scored: DataFrame, keys: list[str], with_bars: bool = False) -> DataFrame:
    """Latest close and return, rolling mean, volatility, anomaly count and share per key."""
    latest = F.max_by(F.struct("close", "pct_change", "rolling_avg_close", "volatility"), "ts")
    agg = scored.groupBy(*keys).agg(
        latest.alias("_l"), F.count(F.lit(1)).alias("bars"), F.count_if(F.col("is_anomaly")).alias("anomalies")
    )
    return agg.select(
        *keys,
        *(["bars"] if with_bars else []),
        F.col("_l.close").alias("last_close"),
        (F.col("_l.pct_change") * F.lit(100.0)).alias("return_pct"),
        F.col("_l.rolling_avg_close").alias("rolling_avg_close"),
        F.col("_l.volatility").alias("volatility"),
        "anomalies",
        F.try_divide(F.col("anomalies") * F.lit(100.0), F.col("bars").cast("double")).alias("anomaly_share_pct"),
    )


def dashboard_kpis(spark: SparkSession, tables_dir: str, period: str = "6mo") -> DataFrame:
    """Headline figures of every ticker with bars in the period."""
    return headline_figures(dashboard_scored(spark, tables_dir, period), ["ticker"])


def score_quantile_by_ticker(spark: SparkSession, tables_dir: str, period: str = "6mo") -> DataFrame:
    """Per ticker, the interpolated 5th percentile of the scores shown for the period."""
    scored = dashboard_scored(spark, tables_dir, period).where(F.col("anomaly_score").isNotNull())
    return scored.groupBy("ticker").agg(F.percentile(F.col("anomaly_score"), F.lit(0.05)).alias("score_q05"))


def load_saved_model(spark: SparkSession, tables_dir: str) -> FO.ForestModel:
    """Fit (or reuse) the daily model, then load it back from its saved tables."""
    run = fit_model(spark, tables_dir)
    return model_load(spark, run.model_path)


def flagged_table(spark: SparkSession, tables_dir: str, period: str = "6mo") -> DataFrame:
    """The dashboard's table of flagged days per ticker, formatted for display.

    Money is shown as ``$1234.50`` (no thousands separators), the score to 4
    places; values are rounded half away from zero before formatting.
    """
    scored = dashboard_scored(spark, tables_dir, period).where(F.col("is_anomaly"))

    def money(c):
        return F.format_string("$%.2f", F.round(F.col(c), 2))

    return scored.select(
        "ticker",
        F.to_date("ts").alias("Date"),
        money("close").alias("Close Price"),
        money("rolling_avg_close").alias("5d Avg"),
        money("volatility").alias("Volatility"),
        F.format_string("%.4f", F.round(F.col("anomaly_score"), 4)).alias("Anomaly Score"),
    )
