"""The live window statistics stream.

Reads tick messages, decodes them with the declared tick schema, applies a
2-minute watermark on event time and keeps the mean and sample deviation of
close per 5-minute window and ticker. In update mode each micro-batch emits
only the windows it changed; every emitted batch is printed in full and
stored under its batch id, so the latest row per key is the current state
and a restarted query, resuming from its checkpoint, neither recounts nor
loses messages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.operators.ticks import WATERMARK_DELAY, WINDOW, tick_decode, window_aggregates, window_stats_columns

STATS = "window_start timestamp, window_end timestamp, ticker string, rolling_avg_close double, volatility double"
_SEVERAL_AGGREGATES = "spark.sql.streaming.statefulOperator.allowMultiple"


def windowed_stats(messages: DataFrame, size: str = WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Watermarked window statistics over a (streaming) DataFrame of topic messages."""
    ticks = tick_decode(messages).where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    return window_stats_columns(window_aggregates(ticks, size))


def _emit(batch: DataFrame, batch_id: int, base: str, console: bool) -> None:
    path = os.path.join(base, "updates", f"batch_id={batch_id}")
    batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(path)
    if console:
        emitted = batch.sparkSession.read.schema(batch.schema).parquet(path)
        print(f"window statistics, batch {batch_id}")
        emitted.orderBy("window_start", "ticker").show(n=max(emitted.count(), 1), truncate=False)


def start_window_stats(
    spark: SparkSession,
    messages: DataFrame,
    base: str,
    output_mode: str = "update",
    console: bool = True,
    trigger: dict | None = None,
):
    """Start the stream; ``output_mode`` is ``update`` (changed windows) or ``append`` (closed windows)."""
    stats = windowed_stats(messages)
    writer = (
        stats.writeStream.outputMode(output_mode)
        .foreachBatch(lambda df, bid: _emit(df, bid, base, console))
        .option("checkpointLocation", os.path.join(base, "checkpoint"))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    # With more than one aggregate allowed, Spark drops late ticks by the watermark of one batch earlier.
    several = spark.conf.get(_SEVERAL_AGGREGATES)
    spark.conf.set(_SEVERAL_AGGREGATES, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(_SEVERAL_AGGREGATES, several)


def emitted(spark: SparkSession, base: str) -> DataFrame:
    """Every row that the stream has emitted, with its ``batch``."""
    return spark.read.schema(f"{STATS}, batch int").parquet(os.path.join(base, "updates"))


def current_state(spark: SparkSession, base: str) -> DataFrame:
    """The last emitted row of every (window, ticker)."""
    last = Window.partitionBy("window_start", "ticker").orderBy(F.col("batch").desc())
    return emitted(spark, base).withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1).drop("_r", "batch", "batch_id")
