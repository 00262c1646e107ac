"""Tick topic jobs: decoding, publishing, window statistics and replays.

The topic arrives as rows of (partition, offset, broker time, key, value).
Window statistics, ingest, replay and publishing run as streams, defined in
``barwatch.streaming``. Which ticks come too late for their window is also
worked out from the whole table: each message's micro-batch (one per broker
minute), the watermark in force for it, and whether its window had closed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.config import prepare_session, run_folder
from barwatch.operators import bars as B
from barwatch.operators import ticks as T
from barwatch.sources.tables import load_table, stream_table, table_path
from barwatch.sources.topic import TOPIC_COLUMNS, topic_stream, write_batches
from barwatch.streaming.ingest import start_tick_ingest
from barwatch.streaming.publish import start_tick_publish
from barwatch.streaming.replay import start_topic_log
from barwatch.streaming.window_stats import current_state, emitted, start_window_stats

#: Messages that the window stream reads in one micro-batch, up to the end of a minute.
BATCH_MESSAGES = 50_000


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    messages = load_table(spark, tables_dir, "tick_log")
    return T.tick_decode(messages, keep=["partition", "offset", "ts"])


def tick_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message decoded into typed tick fields plus an event time."""
    return _decoded(spark, tables_dir).drop("ts")


def tick_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tick message per current minute bar."""
    prepare_session(spark)
    bars = load_table(spark, tables_dir, "bars").where(F.col("interval") == "1m")
    return T.tick_build(B.latest_version(bars))


def window_stats_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute window statistics over the whole topic, counting every message."""
    agg = T.window_aggregates(_decoded(spark, tables_dir).where(F.col("event_time").isNotNull()))
    return T.window_stats_columns(agg, with_count=True)


def _replayed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.replay_with_watermarks(_decoded(spark, tables_dir))


def _micro_batches(messages: DataFrame, size: int = BATCH_MESSAGES) -> DataFrame:
    """Topic messages with ``since``, the micro-batch in which the window stream reads each.

    A micro-batch takes whole minutes of broker time, about ``size`` messages in all, so
    there are no more of them than the topic's size asks for. A tick that is too late for
    its window goes with the next micro-batch: by then the watermark has passed the
    window's end, as it had when the tick came in. No other tick meets a higher
    watermark than at its own minute, so every window gets the ticks that it would get
    minute by minute.
    """
    decoded = T.tick_decode(messages, keep=TOPIC_COLUMNS)
    timed = T.replay_with_watermarks(decoded).select(*TOPIC_COLUMNS, F.col("batch").alias("minute"), F.col("late").cast("int").alias("late"))
    untimed = decoded.where(F.col("event_time").isNull()).select(*TOPIC_COLUMNS, F.date_trunc("minute", "ts").alias("minute"), F.lit(0).alias("late"))
    minutes = messages.groupBy(F.date_trunc("minute", "ts").alias("minute")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    minutes = minutes.select("minute", F.floor(F.coalesce(before, F.lit(0)) / size).alias("place"))
    return timed.unionByName(untimed).join(minutes, "minute").select(*TOPIC_COLUMNS, (F.col("place") + F.col("late")).alias("since"))


def _stream_windows(spark: SparkSession, tables_dir: str, output_mode: str, console: bool) -> str:
    """Run the window stream over the whole topic, in the order of broker time, and return its folder."""
    prepare_session(spark)
    base = run_folder(spark, "streams", "windows")
    write_batches(_micro_batches(load_table(spark, tables_dir, "tick_log")), f"{base}/topic", "since")
    messages = topic_stream(spark, f"{base}/topic", max_files=1)
    start_window_stats(spark, messages, base, output_mode, console, {"availableNow": True}).awaitTermination()
    return base


def stream_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into watermarked window statistics; return the last emitted state of each window."""
    return current_state(spark, _stream_windows(spark, tables_dir, "update", console=True))


def window_stats_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into window statistics emitted once, when the watermark closes the window."""
    return emitted(spark, _stream_windows(spark, tables_dir, "append", console=False)).drop("batch", "batch_id")


def late_tick_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, ticks that reached a window and ticks dropped as too late."""
    replayed = _replayed(spark, tables_dir)
    return replayed.groupBy("ticker").agg(
        F.count_if(~F.col("late")).cast("bigint").alias("counted"),
        F.count_if(F.col("late")).cast("bigint").alias("dropped"),
    )


def tick_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a table of usable decoded ticks; return that table."""
    prepare_session(spark)
    base = run_folder(spark, "streams", "tick_ingest")
    query = start_tick_ingest(spark, topic_stream(spark, table_path(tables_dir, "tick_log")), base, available_now=True)
    query.awaitTermination()
    return spark.read.parquet(os.path.join(base, "ticks")).select(
        "partition", "offset", "ticker", "event_time", "open", "high", "low", "close", "volume"
    )


def topic_replay_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic from its start as log lines; return the lines written."""
    prepare_session(spark)
    base = run_folder(spark, "streams", "topic_log")
    query = start_topic_log(spark, topic_stream(spark, table_path(tables_dir, "tick_log")), base, available_now=True)
    query.awaitTermination()
    return spark.read.parquet(os.path.join(base, "lines")).select("partition", "offset", "line")


def published_ticks(bars_1m: DataFrame, trigger_unit: str = "minute") -> DataFrame:
    """Messages the publisher sends when each trigger takes one minute of fetched bars.

    Per trigger and ticker the newest bar (ties: latest fetch) is published
    when it is later than everything the ticker had before; since a bar not
    published is never later than the last one published, that is the
    running maximum of earlier candidates.
    """
    newest = bars_1m.groupBy(F.date_trunc(trigger_unit, "fetched_at").alias("trigger"), "ticker").agg(
        F.max_by(F.struct(*B.BAR_VALUES, "ts"), F.struct("ts", "fetched_at")).alias("_b")
    )
    candidates = newest.select("trigger", "ticker", "_b.*")
    before = Window.partitionBy("ticker").orderBy("trigger").rowsBetween(Window.unboundedPreceding, -1)
    fresh = candidates.withColumn("_prev", F.max("ts").over(before)).where(
        F.col("_prev").isNull() | (F.col("ts") > F.col("_prev"))
    )
    return T.tick_build(fresh)


def tick_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish ticks from minute bars read as a stream; return the messages."""
    prepare_session(spark)
    base = run_folder(spark, "streams", "tick_publish")
    start_tick_publish(stream_table(spark, tables_dir, "bars"), base, available_now=True).awaitTermination()
    return spark.read.schema("ticker string, ts timestamp, value binary").parquet(f"{base}/messages")
