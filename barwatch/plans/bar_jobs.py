"""Bar jobs: building bars from trades, choosing the current version of each
bar, listing series and cutting trailing periods.

Each job takes ``(spark, tables_dir)`` plus its parameters and returns a
DataFrame; nothing runs until an action is called, except the few scalar
look-ups (latest bar time, watched tickers) that become literals so that
Catalyst can push them into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import prepare_session, run_folder
from barwatch.operators import bars as B
from barwatch.operators.bar_store import merge_batch, read_store
from barwatch.operators.joins import keep_keys
from barwatch.sources.tables import load_table

# The same results as SQL for DuckDB (tables registered as views under their names), used by the tests.
BARS_FROM_TRADES_SQL = """
WITH counted AS (
  SELECT DISTINCT ON (seq) seq, ticker, ts, price, volume FROM trades
  WHERE price IS NOT NULL AND CAST(price AS VARCHAR) NOT ILIKE '%nan%' AND price > 0
)
SELECT ticker, date_trunc('hour', ts) AS ts,
       arg_min(price, (ts, seq, price)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, seq, price)) AS close,
       CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume, count(*) AS trades
FROM counted GROUP BY ALL
"""

BARS_LATEST_VERSION_SQL = """
SELECT ticker, interval, ts, open, high, low, close, volume, fetched_at FROM bars
QUALIFY row_number() OVER (PARTITION BY ticker, interval, ts ORDER BY fetched_at DESC) = 1
"""

DISTINCT_TICKERS_SQL = """
SELECT ticker, interval, count(DISTINCT ts) AS bars FROM bars GROUP BY ticker, interval
"""

SERIES_POSITIONS_SQL = """
SELECT ticker, interval, ts, row_number() OVER (PARTITION BY ticker, interval ORDER BY ts) AS position
FROM (SELECT DISTINCT ticker, interval, ts FROM bars)
"""

LATEST_BAR_PER_TICKER_SQL = """
SELECT ticker, interval, ts, open, high, low, close, volume FROM bars
QUALIFY row_number() OVER (PARTITION BY ticker, interval ORDER BY ts DESC, fetched_at DESC) = 1
"""

LOOKBACK_WINDOW_SQL = """
WITH t AS (SELECT max(ts) AS t FROM bars WHERE interval = '1d')
SELECT ticker, ts, open, high, low, close, volume
FROM bars, t
WHERE interval = '1d' AND ts > t.t - INTERVAL 6 MONTH AND ts <= t.t
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC) = 1
"""

HISTORY_FETCH_SQL = """
WITH t AS (SELECT max(ts) AS t FROM bars WHERE interval = '1d')
SELECT ticker, ts, CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close, volume
FROM bars, t
WHERE interval = '1d' AND ts > t.t - INTERVAL 2 YEAR AND ts <= t.t
  AND ticker IN (SELECT ticker FROM instruments WHERE watch)
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC) = 1
"""


def _session(spark: SparkSession) -> SparkSession:
    return prepare_session(spark)


def bars_from_trades(spark: SparkSession, tables_dir: str, interval: str = "1h") -> DataFrame:
    """OHLCV bars per ticker (as given) and bar start, built from raw trades."""
    _session(spark)
    return B.bars_from_trades(load_table(spark, tables_dir, "trades"), interval)


def bars_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per bar: the version the provider returned last."""
    _session(spark)
    return B.latest_version(load_table(spark, tables_dir, "bars"))


def distinct_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (ticker, interval) series in the bar data with its number of bars."""
    _session(spark)
    return B.distinct_series(load_table(spark, tables_dir, "bars"))


def series_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of each bar within its series in time order."""
    _session(spark)
    bars = load_table(spark, tables_dir, "bars").select(*B.BAR_KEY).repartition(*B.SERIES).distinct()
    return B.series_positions(bars)


def latest_bar_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest current bar of each ticker and interval."""
    _session(spark)
    current = B.latest_version(load_table(spark, tables_dir, "bars"))
    return B.latest_bar(current)


def lookback_window(spark: SparkSession, tables_dir: str, interval: str = "1d", period: str = "6mo") -> DataFrame:
    """The trailing ``period`` of every series of one interval, current versions only."""
    _session(spark)
    bars = load_table(spark, tables_dir, "bars")
    as_of = B.latest_ts(bars, interval)
    cut = B.lookback_filter(bars.where(F.col("interval") == interval), period, as_of)
    current = B.latest_version(cut)
    return current.select("ticker", "ts", "open", "high", "low", "close", "volume")


def watched_bars(spark: SparkSession, tables_dir: str, interval: str) -> DataFrame:
    """Bars of one interval for the tickers on the watch list (matched exactly)."""
    instruments = load_table(spark, tables_dir, "instruments").where(F.col("watch"))
    bars = load_table(spark, tables_dir, "bars").where(F.col("interval") == interval)
    return keep_keys(bars, instruments, "ticker")


def history_fetch(spark: SparkSession, tables_dir: str, interval: str = "1d", period: str = "2y") -> DataFrame:
    """Watched tickers' bars of one interval over a trailing calendar period.

    Keeps time, ticker, close and volume of the current version of each bar;
    a NaN close becomes NULL. The period ends at the latest bar of that
    interval in the table.
    """
    _session(spark)
    as_of = B.latest_ts(load_table(spark, tables_dir, "bars"), interval)
    cut = B.lookback_filter(watched_bars(spark, tables_dir, interval), period, as_of)
    current = B.latest_version(cut, by_series=True, values=["close", "volume"])
    return B.prices_nan_to_null(current, ["close"]).select("ticker", "ts", "close", "volume")


def bars_merge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge all fetched bars into a bar store, each date of fetching as a batch of its own; later fetches win."""
    _session(spark)
    target = store or run_folder(spark, "bar_store")
    merge_batch(spark, target, load_table(spark, tables_dir, "bars"))
    return read_store(spark, target)


def complete_history(provider: DataFrame, trades: DataFrame, interval: str = "1m") -> DataFrame:
    """The provider's bars of one interval, with missing values and bars filled in from trades.

    A ticker is matched as the provider spells it; in trades it may have spaces
    around it and small letters. ``from_trades`` counts the values that trades gave.
    Both sides are spread by ticker and time, so a busy ticker is not one task's work.
    """
    latest = F.max_by(F.struct(*B.BAR_VALUES), "fetched_at").alias("given")
    given = B.prices_nan_to_null(provider.where(F.col("interval") == interval)).groupBy("ticker", "ts").agg(latest)
    small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    built = B.bars_from_trades(trades.withColumn("ticker", F.translate(F.trim("ticker"), small, large)), interval)
    built = built.select("ticker", "ts", F.struct(*B.BAR_VALUES).alias("built"))
    filled = [(F.col(f"given.{c}").isNull() & F.col(f"built.{c}").isNotNull()).cast("int") for c in B.BAR_VALUES]
    return given.join(built, ["ticker", "ts"], "full").select(
        "ticker", "ts", *[F.coalesce(f"given.{c}", f"built.{c}").alias(c) for c in B.BAR_VALUES], sum(filled[1:], filled[0]).alias("from_trades")
    )


def minute_history_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute bars of the provider, completed from trades where values or whole sessions are missing."""
    _session(spark)
    return complete_history(load_table(spark, tables_dir, "bars"), load_table(spark, tables_dir, "trades"))
