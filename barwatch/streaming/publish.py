"""Publishing ticks from minute bars that arrive on a stream.

Each minute of fetching gives at most one tick per ticker: its newest bar, if
that is later than the last one published. The time of the last one is kept in
the stream's state, so a restarted stream publishes nothing twice.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barwatch.operators.ticks import tick_build


def _newer(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    bars = pd.concat(list(batches)).sort_values(["minute", "at", "fetched"], na_position="first")
    newest = bars.drop_duplicates("minute", keep="last")
    last = state.get[0] if state.exists else -(2**63)
    published = newest["at"].cummax().shift(fill_value=last).clip(lower=last)
    fresh = newest[newest["at"] > published]
    if len(fresh):
        state.update((int(fresh["at"].iloc[-1]),))
    yield fresh[["ticker", "at", "value"]]


def new_ticks(bars: DataFrame) -> DataFrame:
    """``ticker``, ``ts`` and message ``value`` of every tick to publish from a stream of bars."""
    minute_bars = bars.where((F.col("interval") == "1m") & F.col("ts").isNotNull())
    ticks = tick_build(minute_bars, keep=["fetched_at"]).select(
        "ticker",
        F.unix_micros("ts").alias("at"),
        F.unix_micros("fetched_at").alias("fetched"),
        F.unix_micros(F.date_trunc("minute", "fetched_at")).alias("minute"),
        "value",
    )
    fresh = ticks.groupBy("ticker").applyInPandasWithState(
        _newer, "ticker string, at long, value binary", "last long", "append", GroupStateTimeout.NoTimeout
    )
    return fresh.select("ticker", F.timestamp_micros("at").alias("ts"), "value")


def start_tick_publish(bars: DataFrame, base: str, topic: Mapping[str, str] | None = None, available_now: bool = False):
    """Publish to a Kafka topic, given its connector options, or else to files in ``<base>/messages``."""
    ticks = new_ticks(bars)
    if topic:
        # Without a key column, messages go out with no key.
        writer = ticks.select("value").writeStream.format("kafka").options(**topic)
    else:
        writer = ticks.writeStream.format("parquet").option("path", f"{base}/messages")
    writer = writer.outputMode("append").option("checkpointLocation", f"{base}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()
