"""Streaming jobs agree with their batch counterparts and survive restarts."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from barwatch.plans import model_jobs, stream_jobs
from barwatch.sources.tables import stream_table
from barwatch.streaming.detect import latest_verdicts, remembered, start_stream_detect
from barwatch.streaming.ingest import start_tick_ingest


def test_stream_detect_equals_batch_verdicts(spark, small_dir):
    batch = model_jobs.forest_predict(spark, small_dir).toPandas().sort_values(["ticker", "ts"]).reset_index(drop=True)
    stream = stream_jobs.stream_detect(spark, small_dir).toPandas().sort_values(["ticker", "ts"]).reset_index(drop=True)
    assert len(batch) == len(stream)
    assert (batch["ticker"] == stream["ticker"]).all() and (batch["ts"] == stream["ts"]).all()
    a, b = batch["anomaly_score"].to_numpy(dtype=float), stream["anomaly_score"].to_numpy(dtype=float)
    assert np.array_equal(np.isnan(a), np.isnan(b))
    assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], atol=1e-9)


def test_bars_out_of_order_are_all_scored(spark, small_dir):
    model = model_jobs.load_saved_model(spark, small_dir)
    bars = spark.read.parquet(os.path.join(small_dir, "bars.parquet")).where("interval = '1h'")
    base = tempfile.mkdtemp(prefix="barwatch-detect-")
    bars.repartition(3, "ts").write.parquet(f"{base}/in")
    stream = spark.readStream.schema(bars.schema).option("maxFilesPerTrigger", 1).parquet(f"{base}/in")
    start_stream_detect(spark, stream, model, f"{base}/out", available_now=True).awaitTermination()
    got = latest_verdicts(spark, f"{base}/out").select("ticker", "ts", F.round("anomaly_score", 9).alias("score"), "anomaly")
    batch = model_jobs.forest_predict(spark, small_dir)
    batch = batch.select("ticker", "ts", F.round("anomaly_score", 9).alias("score"), "anomaly")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0


def test_bars_in_time_order_are_scored_without_the_stored_ones(spark, small_dir):
    model = model_jobs.load_saved_model(spark, small_dir)
    bars = spark.read.parquet(os.path.join(small_dir, "bars.parquet")).where("interval = '1h'")
    base = tempfile.mkdtemp(prefix="barwatch-detect-")
    cuts = [F.lit(c).cast("timestamp") for c in ("2000-01-01", "2026-02-11", "2026-02-12 16:00:00", "2100-01-01")]
    for i, (since, until) in enumerate(zip(cuts, cuts[1:])):
        bars.where((F.col("ts") >= since) & (F.col("ts") < until)).coalesce(1).write.parquet(f"{base}/in/{i}")
        stream = spark.readStream.schema(bars.schema).parquet(f"{base}/in/*")
        start_stream_detect(spark, stream, model, f"{base}/out", available_now=True).awaitTermination()
        # Stored bars that nobody needs may as well be wrong.
        stored = spark.read.parquet(f"{base}/out/bars/batch={i}")
        assert stored.where("role = 'late'").isEmpty()
        rows = stored.withColumn("close", F.lit(-1.0)).toPandas()
        spark.createDataFrame(rows, stored.schema).write.mode("overwrite").parquet(f"{base}/out/bars/batch={i}")
    got = latest_verdicts(spark, f"{base}/out").select("ticker", "ts", F.round("anomaly_score", 9).alias("score"), "anomaly")
    batch = model_jobs.forest_predict(spark, small_dir)
    batch = batch.select("ticker", "ts", F.round("anomaly_score", 9).alias("score"), "anomaly")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0


def test_the_last_known_close_is_remembered_however_old():
    bars = pd.DataFrame({"at": range(40), "fetched": 0, "close": [1.0, 2.0, 3.0] + [None] * 37, "volume": 1.0})
    assert remembered(bars)["at"].tolist() == [2, *range(21, 40)]


def test_each_folder_has_its_own_model(spark, small_dir, odd_dir):
    first = model_jobs.fit_model(spark, small_dir).model.cutoff
    model_jobs.fit_model(spark, odd_dir)
    assert model_jobs.load_saved_model(spark, small_dir).cutoff == first


def test_tick_ingest_restart_writes_nothing_twice(spark, small_dir):
    base = tempfile.mkdtemp(prefix="barwatch-ingest-")
    for _ in range(2):
        start_tick_ingest(spark, stream_table(spark, small_dir, "tick_log"), base, available_now=True).awaitTermination()
    ticks = spark.read.parquet(os.path.join(base, "ticks"))
    quarantined = spark.read.parquet(os.path.join(base, "quarantine"))
    total = spark.read.parquet(os.path.join(small_dir, "tick_log.parquet")).count()
    assert ticks.count() + quarantined.count() == total
    assert ticks.select("partition", "offset").distinct().count() == ticks.count()
