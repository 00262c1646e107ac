"""Replaying the tick topic from its start as one log line per message.

The first run reads the topic from the earliest offset; the checkpoint keeps
the position, so a restart continues after the last rendered message. The
file sink's commit log makes each batch's lines visible exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barwatch.operators.ticks import log_line, tick_decode


def start_topic_log(spark: SparkSession, messages: DataFrame, base: str, available_now: bool = False):
    """Start rendering log lines from a streaming DataFrame of topic messages."""
    lines = log_line(tick_decode(messages))
    writer = (
        lines.writeStream.format("parquet")
        .option("path", os.path.join(base, "lines"))
        .option("checkpointLocation", os.path.join(base, "checkpoint"))
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
