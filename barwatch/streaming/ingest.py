"""Streaming ingest of the tick topic into a table of decoded ticks.

Usable messages (a JSON object with a ticker and a parseable time) are
appended to ``<base>/ticks`` with NaN prices as NULL; the rest go to
``<base>/quarantine`` with their partition, offset and reason, and
``<base>/metrics`` keeps per-batch counts, including rows dropped for lack of
a time. Each micro-batch writes its rows under its batch id with overwrite,
so a batch replayed after a restart replaces its own output: every message
lands exactly once. Messages are never merged or de-duplicated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.functions.numeric import nan_to_null
from barwatch.operators.ticks import tick_decode

TICK_COLUMNS = ["partition", "offset", "ticker", "event_time", "open", "high", "low", "close", "volume"]


def classify_ticks(messages: DataFrame) -> DataFrame:
    """Decoded ticks with a ``reason`` column: NULL for usable messages."""
    decoded = tick_decode(messages)
    nothing_read = F.coalesce(*[F.col(c).cast("string") for c in ["ticker", "timestamp", "open", "high", "low", "close", "volume"]]).isNull()
    reason = (
        F.when(nothing_read, F.lit("unreadable"))
        .when(F.col("ticker").isNull(), F.lit("no_ticker"))
        .when(F.col("event_time").isNull(), F.lit("no_time"))
    )
    return decoded.withColumn("reason", reason)


def _write_batch(batch: DataFrame, batch_id: int, base: str) -> None:
    classified = classify_ticks(batch).persist()
    usable = classified.where(F.col("reason").isNull()).select(
        "partition", "offset", "ticker", "event_time",
        *[nan_to_null(c).alias(c) for c in ["open", "high", "low", "close"]], "volume",
    )
    usable.write.mode("overwrite").parquet(os.path.join(base, "ticks", f"batch={batch_id}"))
    classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason").write.mode("overwrite").parquet(
        os.path.join(base, "quarantine", f"batch={batch_id}")
    )
    classified.agg(
        F.lit(batch_id).alias("batch"),
        F.count_if(F.col("reason").isNull()).alias("usable"),
        F.count_if(F.col("reason") == "no_time").alias("dropped_no_time"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    ).write.mode("overwrite").parquet(os.path.join(base, "metrics", f"batch={batch_id}"))
    classified.unpersist()


def start_tick_ingest(spark: SparkSession, messages: DataFrame, base: str, available_now: bool = False):
    """Start the ingest stream over a streaming DataFrame of topic messages."""
    writer = (
        messages.writeStream.foreachBatch(lambda df, bid: _write_batch(df, bid, base))
        .option("checkpointLocation", os.path.join(base, "checkpoint"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
