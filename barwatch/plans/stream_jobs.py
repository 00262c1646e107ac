"""Streaming detection job over the bar table read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwatch.config import prepare_session, run_folder
from barwatch.plans.model_jobs import load_saved_model
from barwatch.sources.tables import stream_table
from barwatch.streaming.detect import latest_verdicts, start_stream_detect


def stream_detect(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    """Verdicts for bars arriving on a stream, whatever order they come in."""
    model = load_saved_model(spark, tables_dir)
    prepare_session(spark)
    base = run_folder(spark, "streams", "detect")
    query = start_stream_detect(spark, stream_table(spark, tables_dir, "bars"), model, base, interval, available_now=True)
    query.awaitTermination()
    return latest_verdicts(spark, base)
