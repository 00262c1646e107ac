"""Price bar operators: building, de-duplicating, cutting and listing bars.

Bars are one long DataFrame keyed by ``(ticker, interval, ts)``; a series is
one ``(ticker, interval)`` pair. Tickers are compared exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwatch.functions.numeric import nan_to_null

SERIES = ["ticker", "interval"]
BAR_KEY = ["ticker", "interval", "ts"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_VALUES = ["open", "high", "low", "close", "volume"]

# Bar interval codes and the unit a bar's start is truncated to.
INTERVAL_UNITS = {"1m": "minute", "1h": "hour", "1d": "day"}

# Lookback periods: code -> (calendar months, calendar days).
PERIODS = {
    "1d": (0, 1),
    "5d": (0, 5),
    "1mo": (1, 0),
    "3mo": (3, 0),
    "6mo": (6, 0),
    "1y": (12, 0),
    "2y": (24, 0),
}


def bars_from_trades(trades: DataFrame, interval: str = "1h") -> DataFrame:
    """OHLCV bars per ticker and bar start from raw trades.

    A redelivered trade (same ``seq``) counts once, and only trades with a
    positive price count. ``open`` and ``close`` are the first and last
    trade by ``(ts, seq, price)``.

    Plan: the de-duplication shuffles on the trade's own columns (led by
    ``seq``), which spreads evenly however skewed the tickers are; the bar
    aggregate then combines map-side, so the second shuffle carries at most
    one partial row per bar and map partition.
    """
    unit = INTERVAL_UNITS[interval]
    price = F.col("price")
    counted = trades.where(price.isNotNull() & ~F.isnan(price) & (price > 0)).select(
        "seq", "ticker", "ts", "price", "volume"
    )
    # Copies of a trade are identical rows, so a distinct over all columns
    # removes them with grouping keys only (hash aggregation, no buffers).
    once = counted.distinct()
    order = trade_order_key(F.col("ts"), F.col("seq"))
    return (
        once.groupBy("ticker", F.date_trunc(unit, "ts").alias("ts"))
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def trade_order_key(ts: Column, seq: Column) -> Column:
    """A fixed-width number ordered like (ts, seq): microseconds * 10^20 + (seq + 10^19).

    A decimal(38, 0) key keeps the aggregation buffer fixed-width, so the
    first/last-trade aggregates run as hash aggregation rather than sorting.
    Trades are unique by ``seq`` once copies are removed, so (ts, seq) is a
    total order and the price tie-break never decides.
    """
    big = "decimal(38,0)"
    micros = F.unix_micros(ts).cast(big)
    return micros * F.lit(str(10**20)).cast(big) + (seq.cast(big) + F.lit(str(10**19)).cast(big))


def latest_version(bars: DataFrame, by_series: bool = False, values: list[str] = BAR_VALUES) -> DataFrame:
    """One row per ``(ticker, interval, ts)``: the version fetched last.

    Rows that share the key and ``fetched_at`` are identical, so taking the
    row with the largest ``fetched_at`` is deterministic. With
    ``by_series=True`` the rows are first clustered by series, so that a
    following per-series window reuses the same shuffle instead of adding a
    second one. ``values`` picks the bar columns to carry.
    """
    if by_series:
        bars = bars.repartition(*SERIES)
    payload = F.struct(*values, "fetched_at")
    return (
        bars.groupBy(*BAR_KEY)
        .agg(F.max_by(payload, "fetched_at").alias("_v"))
        .select(*BAR_KEY, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v.fetched_at").alias("fetched_at"))
    )


def latest_version_slim(bars: DataFrame) -> DataFrame:
    """Current version of each bar with only close and volume."""
    return latest_version(bars, values=["close", "volume"])


def prices_nan_to_null(bars: DataFrame, columns: list[str] = PRICE_COLUMNS) -> DataFrame:
    """NaN prices become NULL, so rolling statistics treat them as missing."""
    return bars.withColumns({c: nan_to_null(c) for c in columns})


def distinct_series(bars: DataFrame) -> DataFrame:
    """Each ``(ticker, interval)`` present, with its number of distinct bar starts."""
    return bars.groupBy(*SERIES).agg(F.count_distinct("ts").alias("bars"))


def series_positions(bars: DataFrame) -> DataFrame:
    """1-based position of each bar within its series in time order."""
    w = Window.partitionBy(*SERIES).orderBy("ts")
    return bars.select(*BAR_KEY, F.row_number().over(w).cast("bigint").alias("position"))


def latest_bar(bars: DataFrame, keys: list[str] = SERIES) -> DataFrame:
    """The newest bar (largest ``ts``) of each series; values as stored."""
    payload = F.struct("ts", *BAR_VALUES)
    return (
        bars.groupBy(*keys)
        .agg(F.max_by(payload, "ts").alias("_b"))
        .select(*keys, F.col("_b.ts").alias("ts"), *[F.col(f"_b.{c}").alias(c) for c in BAR_VALUES])
    )


def period_start(as_of: dt.datetime, period: str) -> Column:
    """``as_of`` minus a calendar period, as a constant timestamp column."""
    months, days = PERIODS[period]
    start = F.lit(as_of)
    if months:
        start = start - F.make_interval(F.lit(0), F.lit(months))
    if days:
        start = start - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(days))
    return start


def latest_ts(bars: DataFrame, interval: str) -> dt.datetime | None:
    """The largest bar start of one interval over all tickers."""
    return bars.where(F.col("interval") == interval).agg(F.max("ts")).first()[0]


def lookback_filter(bars: DataFrame, period: str, as_of: dt.datetime | None) -> DataFrame:
    """Keep bars with ``as_of - period < ts <= as_of``.

    ``as_of`` is a literal, so Catalyst folds the bounds into constants and
    pushes both comparisons into the Parquet scan.
    """
    if as_of is None:
        return bars.where(F.lit(False))
    return bars.where((F.col("ts") > period_start(as_of, period)) & (F.col("ts") <= F.lit(as_of)))
