"""Tick messages: building, encoding, decoding, rendering and windowing them.

A tick is the newest minute bar of a ticker, sent as UTF-8 JSON with the
fields ``ticker, timestamp, open, high, low, close, volume``.

Window statistics follow the stream's rules: 5-minute tumbling windows
aligned to the epoch, mean and sample deviation of close per (window,
ticker), and a watermark 2 minutes behind the largest event time seen. A
tick is dropped when its window has closed, i.e. when the window's end is at
or below the watermark of the micro-batch it arrives in; a tick older than
the watermark still counts while its window is open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.numeric import nan_to_null
from barwatch.functions.timefmt import iso_seconds, parse_instant
from barwatch.schemas import TICK_JSON

WINDOW = "5 minutes"
WATERMARK_DELAY = "2 minutes"
BATCH_UNIT = "minute"

TEXT_FIELDS = ["ticker", "timestamp"]
DECODED = ["ticker", "timestamp", "open", "high", "low", "close", "volume"]


def tick_build(bars: DataFrame, keep: list[str] = ()) -> DataFrame:
    """One tick message per bar: prices rounded to 4 places, integer volume, UTF-8 JSON.

    Missing and NaN prices and a missing volume are written as JSON null. The
    columns named in ``keep`` come along.
    """
    prices = {c: F.round(nan_to_null(c), 4) for c in ["open", "high", "low", "close"]}
    payload = F.struct(
        F.col("ticker").alias("ticker"),
        iso_seconds(F.col("ts")).alias("timestamp"),
        prices["open"].alias("open"),
        prices["high"].alias("high"),
        prices["low"].alias("low"),
        prices["close"].alias("close"),
        F.col("volume").cast("bigint").alias("volume"),
    )
    value = F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8")
    return bars.select("ticker", "ts", *keep, value.alias("value"))


def tick_decode(messages: DataFrame, keep: list[str] = ("partition", "offset")) -> DataFrame:
    """Typed tick fields plus ``event_time`` for every message.

    Fields are read by name; a missing field or one whose JSON value does not
    fit its type is NULL, and text that is not a JSON object gives all
    NULLs. ``event_time`` parses ``timestamp`` as an ISO date-time (UTC when
    it has no zone), NULL when it cannot be parsed.
    """
    # Read as the only element of an array, so that text with anything after the object is not one.
    array = F.concat(F.lit("["), F.col("value").cast("string"), F.lit("]"))
    read = F.array(F.from_json(array, f"array<struct<{TICK_JSON}>>", {"allowSingleQuotes": "false"}))
    # One row for each message. Filters on its fields stay behind the explode, so the text is parsed only once.
    parsed = messages.select(*keep, F.explode_outer(F.transform(read, lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0))))).alias("_t"))
    fields = [_json_text(f"_t.{c}") if c in TEXT_FIELDS else F.col(f"_t.{c}") for c in DECODED]
    return parsed.select(*keep, *[f.alias(c) for f, c in zip(fields, DECODED)]).withColumn(
        "event_time", parse_instant(F.col("timestamp"))
    )


def _json_text(field: str) -> Column:
    """A JSON value's text if it is a string, else NULL."""
    value = F.col(field)
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def plain_decimal(column: str) -> Column:
    """A double's shortest decimal text without an exponent, such as 12.0 or 12345678.5."""
    text = F.col(column).cast("string")
    digits = F.regexp_replace(F.col(column).cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E"), F.coalesce(digits, text)).otherwise(text)


def log_line(decoded: DataFrame) -> DataFrame:
    """'[timestamp] ticker | Close: close | Volume: volume' for complete ticks."""
    complete = decoded.where(
        F.col("timestamp").isNotNull() & F.col("ticker").isNotNull() & F.col("close").isNotNull() & F.col("volume").isNotNull()
    )
    line = F.concat(
        F.lit("["), F.col("timestamp"), F.lit("] "), F.col("ticker"),
        F.lit(" | Close: "), plain_decimal("close"),
        F.lit(" | Volume: "), F.col("volume").cast("string"),
    )
    return complete.select("partition", "offset", line.alias("line"))


def window_aggregates(ticks: DataFrame, size: str = WINDOW) -> DataFrame:
    """Count, mean and sample deviation of close per (tumbling window, ticker); NaN counts as NULL."""
    close = nan_to_null("close")
    return ticks.groupBy(F.window("event_time", size).alias("window"), "ticker").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.avg(close).alias("rolling_avg_close"),
        F.stddev_samp(close).alias("volatility"),
    )


def window_stats_columns(agg: DataFrame, with_count: bool = False) -> DataFrame:
    cols = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "ticker",
    ]
    if with_count:
        cols.append(F.col("ticks").cast("bigint").alias("ticks"))
    return agg.select(*cols, "rolling_avg_close", "volatility")


def _delay_seconds(delay: str) -> int:
    amount, unit = delay.split()
    return int(amount) * {"second": 1, "minute": 60, "hour": 3600}[unit.rstrip("s")]


def batch_watermarks(decoded: DataFrame, delay: str = WATERMARK_DELAY, unit: str = BATCH_UNIT) -> DataFrame:
    """Watermark of every micro-batch when each batch holds one ``unit`` of broker time.

    The watermark of a batch is the largest event time of all earlier
    batches minus ``delay`` (none for the first). The running maximum is
    taken within each day, and a small per-day table carries the maximum of
    earlier days, so no step gathers the whole timeline into one task.
    """
    per_batch = decoded.where(F.col("event_time").isNotNull()).groupBy(
        F.date_trunc(unit, "ts").alias("batch")
    ).agg(F.max("event_time").alias("batch_max"))
    per_batch = per_batch.withColumn("day", F.to_date("batch"))
    earlier_today = F.max("batch_max").over(
        Window.partitionBy("day").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = per_batch.groupBy("day").agg(F.max("batch_max").alias("day_max"))
    before_day = daily.select(
        "day",
        F.max("day_max").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier_days"),
    )
    seen = per_batch.withColumn("earlier_today", earlier_today).join(before_day, "day", "left")
    latest_before = F.greatest(F.col("earlier_today"), F.col("earlier_days"))
    return seen.select("batch", (latest_before - F.expr(f"INTERVAL {_delay_seconds(delay)} SECONDS")).alias("watermark"))


def replay_with_watermarks(
    decoded: DataFrame, size: str = WINDOW, delay: str = WATERMARK_DELAY, unit: str = BATCH_UNIT
) -> DataFrame:
    """Decoded ticks with their micro-batch, window and a ``late`` flag under the stream's rules."""
    timed = decoded.where(F.col("event_time").isNotNull()).withColumn("batch", F.date_trunc(unit, "ts"))
    marks = batch_watermarks(decoded, delay, unit)
    joined = timed.join(marks, "batch", "left")
    window = F.window("event_time", size)
    return joined.withColumn("window", window).withColumn(
        "late", F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
    )
