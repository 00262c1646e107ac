"""The hourly detection job: fetch records, validate files, derive features,
score with the saved daily model, and report per run.

One run is one raw file written by the fetch task. Every step works on all
runs at once: files are validated and parsed in parallel, features are
windowed per (file, ticker), and per-run outputs are written as folders
partitioned by ``file_id``, so a run's outputs can be read on their own and
a rerun replaces them.
"""

from __future__ import annotations

import logging
import os

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.config import job_folder, prepare_session, run_folder
from barwatch.functions.json_text import parse_fetch_file
from barwatch.functions.timefmt import local_time_with_offset, parse_instant
from barwatch.operators import bars as B
from barwatch.operators import features as FE
from barwatch.plans.bar_jobs import watched_bars
from barwatch.plans.model_jobs import load_saved_model, score_features
from barwatch.schemas import REPORT_ANOMALY
from barwatch.sources.tables import input_version, load_table

log = logging.getLogger(__name__)

NEW_YORK = "America/New_York"
SESSIONS_FETCHED = 5

HOURLY_FETCH_RECORDS_SQL = """
WITH t AS (SELECT max(ts) AS t FROM bars WHERE interval = '1h'),
cur AS (
  SELECT ticker, ts, CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close, volume
  FROM bars, t
  WHERE interval = '1h' AND ts <= t.t AND ticker IN (SELECT ticker FROM instruments WHERE watch)
  QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC) = 1
),
d AS (SELECT *, timezone('America/New_York', ts) AS ny_time FROM cur),
r AS (
  SELECT *, CAST(epoch(ny_time) - epoch(ts) AS BIGINT) AS off,
         dense_rank() OVER (PARTITION BY ticker ORDER BY CAST(ny_time AS DATE) DESC) AS k
  FROM d
)
SELECT strftime(ny_time, '%Y-%m-%d %H:%M:%S') || CASE WHEN off < 0 THEN '-' ELSE '+' END
         || printf('%02d:%02d', abs(off) // 3600, (abs(off) % 3600) // 60) AS datetime,
       close, volume, ticker
FROM r WHERE k <= 5
"""


def _array_pieces(batches):
    """The pieces of a JSON array, record by record, so that no row holds the whole array."""
    before = "["
    for batch in batches:
        if batch.num_rows:
            pieces = [f",{record}" for record in batch["value"].to_pylist()]
            pieces[0] = before + pieces[0][1:]
            before = ","
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.string())], ["value"])
    yield pa.RecordBatch.from_arrays([pa.array(["[]" if before == "[" else "]"])], ["value"])


def hourly_fetch_records(spark: SparkSession, tables_dir: str, run_time=None, output: str | None = None) -> DataFrame:
    """The last five New York sessions of hourly bars of each watched ticker, as raw records.

    ``datetime`` is the bar start in New York local time with the UTC offset
    then in force. The records of the run are also written as one JSON array
    file, replacing the previous file of the same run.
    """
    prepare_session(spark)
    bars = watched_bars(spark, tables_dir, "1h")
    as_of = run_time or B.latest_ts(load_table(spark, tables_dir, "bars"), "1h")
    current = B.latest_version(bars.where(F.col("ts") <= F.lit(as_of)), by_series=True, values=["close", "volume"])
    local = current.withColumn("_ny_date", F.to_date(F.from_utc_timestamp("ts", NEW_YORK)))
    rank = F.dense_rank().over(Window.partitionBy("ticker").orderBy(F.col("_ny_date").desc()))
    kept = local.withColumn("_k", rank).where(F.col("_k") <= SESSIONS_FETCHED)
    records = kept.select(
        local_time_with_offset(F.col("ts"), NEW_YORK).alias("datetime"),
        F.nanvl("close", F.lit(None).cast("double")).alias("close"),
        "volume",
        "ticker",
    )
    path = output or os.path.join(_runs_folder(spark, tables_dir), "fetched", as_of.strftime("%Y-%m-%dT%H"))
    written = Observation()
    lines = records.select(F.to_json(F.struct("datetime", "close", "volume", "ticker"), {"ignoreNullFields": "false"}).alias("value"))
    lines = lines.observe(written, F.count("*").alias("records")).repartition(1).mapInArrow(_array_pieces, "value string")
    lines.write.mode("overwrite").option("lineSep", " ").text(path)
    log.info("fetched %d hourly records into %s", written.get["records"], path)
    return records


def _runs_folder(spark: SparkSession, tables_dir: str, job: str = "hourly") -> str:
    """Where the runs over these tables keep their outputs; those over others keep them elsewhere."""
    return job_folder(spark, job, input_version(spark, tables_dir, "fetch_files", "bars", "instruments"))


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = load_table(spark, tables_dir, "fetch_files")
    return files.select("file_id", "written_at", parse_fetch_file(F.col("body")).alias("_p"))


def fetch_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw file: valid JSON array or not, record count, records with a bad number."""
    prepare_session(spark)
    v = _validated(spark, tables_dir)
    return v.select(
        "file_id",
        F.col("_p.status").alias("status"),
        F.col("_p.records").alias("records"),
        F.col("_p.bad_numbers").alias("bad_numbers"),
    )


def _run_records(v: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed records of files that passed validation, file statuses)."""
    statuses = v.select("file_id", "written_at", F.col("_p.status").alias("status"))
    ok = v.where(F.col("_p.status") == "ok").select("file_id", "written_at", F.explode("_p.rows").alias("r"))
    records = ok.select(
        "file_id",
        "written_at",
        F.col("r.pos").alias("pos"),
        F.col("r.ticker").alias("ticker"),
        F.col("r.datetime").alias("datetime"),
        parse_instant(F.col("r.datetime")).alias("ts"),
        F.col("r.close").alias("close"),
        F.col("r.volume").alias("volume"),
    )
    return records, statuses


FEATURE_COLUMNS = ["file_id", "ticker", "ts", "close", "volume", "rolling_avg_close", "volatility", "pct_change", "volume_zscore"]


def _run_features(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of all runs, each run's rows together in one partition, and file statuses."""
    records, statuses = _run_records(validated)
    feats = FE.with_lenient_features(records.repartition("file_id"), keys=("file_id", "ticker"), order=("ts", "pos"))
    return feats, statuses


def _write_runs(df: DataFrame, path: str) -> None:
    """One folder per run; the rows of a run already lie together."""
    df.write.mode("overwrite").partitionBy("file_id").json(path, ignoreNullFields=False)


def hourly_compute_features(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Lenient features per (file, ticker) of every file that passed validation.

    Each run's features are written as JSON records under its own
    ``file_id`` folder; files that failed validation are listed in a
    ``failed`` table instead of stopping the other runs.
    """
    prepare_session(spark)
    feats, statuses = _run_features(_validated(spark, tables_dir))
    base = output or _runs_folder(spark, tables_dir)
    _write_runs(feats.select(*FEATURE_COLUMNS, "datetime"), os.path.join(base, "features"))
    statuses.where(F.col("status") != "ok").write.mode("overwrite").parquet(os.path.join(base, "failed"))
    return feats.select(*FEATURE_COLUMNS)


def _run_scores(spark: SparkSession, tables_dir: str, validated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    model = load_saved_model(spark, tables_dir)
    feats, statuses = _run_features(_validated(spark, tables_dir) if validated is None else validated)
    return score_features(spark, feats, model, "1h"), statuses


DETECT_COLUMNS = ["file_id", "ticker", "ts", "close", "anomaly_score", "anomaly", "is_anomaly"]


def hourly_detect_anomalies(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Scores and verdicts for every feature row of every run, using the saved model."""
    prepare_session(spark)
    scored, _ = _run_scores(spark, tables_dir)
    base = output or _runs_folder(spark, tables_dir)
    _write_runs(scored.select(*DETECT_COLUMNS, "datetime"), os.path.join(base, "results"))
    return scored.select(*DETECT_COLUMNS)


def run_reports(scored: DataFrame) -> DataFrame:
    """One nested report per run: totals, rate to 2 places and the flagged rows in order."""
    flagged = F.when(
        F.col("is_anomaly"), F.struct("ticker", "datetime", "close", "anomaly_score").cast(REPORT_ANOMALY)
    )
    agg = scored.groupBy("file_id").agg(
        F.first("written_at").alias("written_at"),
        F.count(F.lit(1)).alias("total_data_points"),
        F.count_if(F.col("is_anomaly")).alias("anomalies_detected"),
        F.array_sort(F.collect_list(flagged)).alias("anomalies"),
    )
    return agg.select(
        "file_id",
        F.date_format("written_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("run_timestamp"),
        F.col("total_data_points").cast("bigint").alias("total_data_points"),
        F.col("anomalies_detected").cast("bigint").alias("anomalies_detected"),
        F.round(F.col("anomalies_detected") * F.lit(100.0) / F.col("total_data_points"), 2).alias("anomaly_rate"),
        "anomalies",
    )


def hourly_save_report(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Per-run report; each run's nested JSON report replaces the previous one."""
    prepare_session(spark)
    scored, _ = _run_scores(spark, tables_dir)
    reports = run_reports(scored)
    base = output or _runs_folder(spark, tables_dir)
    # Stored once, so that neither the JSON reports nor the caller score the runs again.
    path = run_folder(spark, "hourly", "reports")
    reports.write.parquet(path)
    stored = spark.read.schema(reports.schema).parquet(path)
    _write_runs(stored, os.path.join(base, "reports"))
    return stored


def hourly_detect_run(spark: SparkSession, tables_dir: str, output: str | None = None, attempts: int = 2) -> DataFrame:
    """The whole hourly job for every raw file, failed runs included.

    Writes each run's raw, feature and result records and its report. A file
    that cannot be processed is tried once more and then recorded as ``failed``,
    while the others go on. When Spark cannot finish the job at all, for
    instance because storage fails, the same happens to all its runs. Errors
    in the code or the plan reach the caller.
    """
    prepare_session(spark)
    base = output or _runs_folder(spark, tables_dir)
    last_error = None
    for attempt in range(attempts):
        try:
            return _detect_run_once(spark, tables_dir, base)
        except (Py4JJavaError, SparkRuntimeException) as exc:
            last_error = exc
            log.warning("hourly run attempt %d failed: %s", attempt + 1, exc)
    files = load_table(spark, tables_dir, "fetch_files")
    log.error("hourly run failed twice: %s", last_error)
    return files.select(
        "file_id",
        F.lit("failed").alias("status"),
        F.lit(None).cast("bigint").alias("total_data_points"),
        F.lit(None).cast("bigint").alias("anomalies_detected"),
        F.lit(None).cast("double").alias("anomaly_rate"),
    )


def _detect_run_once(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    files = load_table(spark, tables_dir, "fetch_files").select("file_id", "body")
    files.write.mode("overwrite").partitionBy("file_id").text(os.path.join(base, "raw"))
    validated = _validated(spark, tables_dir).persist()
    scored, statuses = _run_scores(spark, tables_dir, validated)
    scored = scored.persist()
    _write_runs(scored.select(*FEATURE_COLUMNS, "datetime"), os.path.join(base, "features"))
    _write_runs(scored.select(*DETECT_COLUMNS, "datetime"), os.path.join(base, "results"))
    reports = run_reports(scored)
    _write_runs(reports, os.path.join(base, "reports"))
    summary = reports.select("file_id", "total_data_points", "anomalies_detected", "anomaly_rate")
    out = statuses.join(summary, on="file_id", how="left").select("file_id", "status", *summary.columns[1:])
    path = run_folder(spark, "hourly", "runs")
    out.write.parquet(path)
    scored.unpersist()
    validated.unpersist()
    return spark.read.schema(out.schema).parquet(path)


BACKFILL_COLUMNS = ["run_at", "tickers", "total_data_points", "anomalies_detected", "anomaly_rate"]


def _run_windows(bars: DataFrame) -> DataFrame:
    """Each bar once for every set of sessions that some run looks at, with the number of its session.

    A run takes a ticker's last five sessions, so all runs on the same day share
    the ``start`` of what they take, and with it the features of every bar.
    """
    local = bars.withColumn("session", F.to_date(F.from_utc_timestamp("ts", NEW_YORK)))
    day = F.dense_rank().over(Window.partitionBy("ticker").orderBy("session"))
    local = local.withColumn("day", day).withColumn("days", F.max("day").over(Window.partitionBy("ticker")))
    starts = F.sequence(F.greatest(F.col("day") - SESSIONS_FETCHED + 1, F.lit(1)), F.col("day"))
    used = F.filter(starts, lambda s: (s == 1) | (s + SESSIONS_FETCHED - 1 <= F.col("days")))
    return local.withColumn("start", F.explode(used)).drop("session", "days")


def backfill_reports(bars: DataFrame, score) -> tuple[DataFrame, DataFrame]:
    """(totals of every hourly run, flagged rows of every run) over the current bars of the watched tickers.

    ``score`` adds ``anomaly_score`` and ``is_anomaly`` to rows with features.
    """
    scored = score(FE.with_lenient_features(_run_windows(bars), ("ticker", "start"))).persist()
    flagged = F.coalesce(F.col("is_anomaly"), F.lit(False))
    so_far = Window.partitionBy("ticker", "start").orderBy("ts")
    # What a run at the time of a ticker's own bar takes of this ticker, and what changed since the bar before.
    own = scored.withColumns({"rows": F.count("*").over(so_far), "flags": F.count_if(flagged).over(so_far)})
    own = own.where((F.col("day") - F.col("start") == SESSIONS_FETCHED - 1) | (F.col("start") == 1))
    series = Window.partitionBy("ticker").orderBy("ts")
    before = {c: F.coalesce(F.lag(c).over(series), F.lit(0)) for c in ("rows", "flags")}
    first = F.lag("ts").over(series).isNull().cast("int")
    steps = own.select("ts", first.alias("tickers"), *[(F.col(c) - b).alias(c) for c, b in before.items()])
    # One row for each hour is left, however many tickers there are.
    steps = steps.groupBy("ts").agg(*[F.sum(c).alias(c) for c in ("tickers", "rows", "flags")])
    total = {c: F.sum(c).over(Window.orderBy("ts")).alias(c) for c in ("tickers", "rows", "flags")}
    rate = F.round(F.col("flags") * F.lit(100.0) / F.col("rows"), 2)
    runs = steps.select(F.col("ts").alias("run_at"), *total.values()).select(
        "run_at", "tickers", F.col("rows").alias("total_data_points"), F.col("flags").alias("anomalies_detected"), rate.alias("anomaly_rate")
    )
    # Runs take a set of sessions from the first bar of its last one until the ticker's next session begins.
    valid = own.groupBy("ticker", "start").agg(F.min("ts").alias("since"))
    valid = valid.withColumn("until", F.lead("since").over(Window.partitionBy("ticker").orderBy("start")))
    days = F.sequence(F.to_date(F.greatest("ts", "since")), F.to_date(F.coalesce("until", "last_run")))
    listed = scored.where(flagged).select("ticker", "start", "ts", "close", "anomaly_score").join(valid, ["ticker", "start"])
    listed = listed.crossJoin(F.broadcast(runs.agg(F.max("run_at").alias("last_run")))).withColumn("date", F.explode(days))
    hours = runs.select("run_at", F.to_date("run_at").alias("date"))
    listed = listed.join(hours, "date").where("run_at >= ts AND run_at >= since AND (until IS NULL OR run_at < until)")
    return runs, listed.select("run_at", "ticker", "ts", "close", "anomaly_score")


def hourly_backfill(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The report of every hourly run that the stored bars allow for, as if none had been missed.

    Each run's report with its flagged rows is written as JSON in a folder of its
    own; a rerun over the same tables replaces the reports.
    """
    prepare_session(spark)
    model = load_saved_model(spark, tables_dir)
    bars = B.latest_version(watched_bars(spark, tables_dir, "1h"), by_series=True, values=["close", "volume"])
    runs, listed = backfill_reports(B.prices_nan_to_null(bars, ["close"]), lambda rows: score_features(spark, rows, model, "1h"))
    stored = run_folder(spark, "backfill", "runs")
    runs.write.parquet(stored)
    runs = spark.read.schema(runs.schema).parquet(stored)
    record = F.struct("ticker", local_time_with_offset(F.col("ts"), NEW_YORK).alias("datetime"), "close", "anomaly_score").cast(REPORT_ANOMALY)
    anomalies = listed.groupBy("run_at").agg(F.array_sort(F.collect_list(record)).alias("anomalies"))
    reports = runs.join(anomalies, "run_at", "left").withColumn("anomalies", F.coalesce("anomalies", F.array().cast(f"array<{REPORT_ANOMALY}>")))
    reports = reports.withColumn("run", F.date_format("run_at", "yyyy-MM-dd'T'HHmm"))
    path = output or os.path.join(_runs_folder(spark, tables_dir, "backfill"), "reports")
    reports.write.mode("overwrite").partitionBy("run").json(path, ignoreNullFields=False)
    return runs.select(*BACKFILL_COLUMNS)
