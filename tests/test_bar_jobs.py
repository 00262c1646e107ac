"""Bar jobs against equivalent SQL and small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barwatch.operators import bars as B
from barwatch.operators.bar_store import merge_batch, read_store
from barwatch.plans import bar_jobs as J
from barwatch.sources.tables import load_table
from frames import assert_frames_match, run_sql

CASES = [
    (J.bars_from_trades, J.BARS_FROM_TRADES_SQL, ["ticker", "ts"]),
    (J.bars_latest_version, J.BARS_LATEST_VERSION_SQL, ["ticker", "interval", "ts"]),
    (J.distinct_tickers, J.DISTINCT_TICKERS_SQL, ["ticker", "interval"]),
    (J.series_positions, J.SERIES_POSITIONS_SQL, ["ticker", "interval", "ts"]),
    (J.latest_bar_per_ticker, J.LATEST_BAR_PER_TICKER_SQL, ["ticker", "interval"]),
    (J.lookback_window, J.LOOKBACK_WINDOW_SQL, ["ticker", "ts"]),
    (J.history_fetch, J.HISTORY_FETCH_SQL, ["ticker", "ts"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, job, sql, key):
    assert_frames_match(job(spark, odd_dir), run_sql(odd_dir, sql), key)


def _trades(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, ticker string, ts timestamp, price double, volume bigint")


def test_bars_from_trades_small_case(spark):
    t0 = dt.datetime(2026, 2, 2, 14, 30, 5)
    rows = [
        (1, "AAA", t0, 10.0, 100),
        (2, "AAA", t0 + dt.timedelta(minutes=1), 12.0, None),
        (2, "AAA", t0 + dt.timedelta(minutes=1), 12.0, None),  # redelivered copy
        (3, "AAA", t0, 9.0, 50),  # same time as seq 1, later seq: after it
        (4, "AAA", t0 + dt.timedelta(minutes=2), float("nan"), 10),
        (5, "AAA", t0 + dt.timedelta(minutes=3), 0.0, 10),
        (6, "AAA", t0 + dt.timedelta(minutes=4), None, 10),
        (7, "aaa", t0, 1.0, 1),
    ]
    out = {(r.ticker, r.ts): r for r in B.bars_from_trades(_trades(spark, rows), "1h").collect()}
    bar = out[("AAA", dt.datetime(2026, 2, 2, 14, 0))]
    assert (bar.open, bar.high, bar.low, bar.close, bar.volume, bar.trades) == (10.0, 12.0, 9.0, 12.0, 150, 4 - 1)
    assert ("aaa", dt.datetime(2026, 2, 2, 14, 0)) in out
    assert len(out) == 2


def test_bars_from_trades_daily_and_minute(spark):
    t0 = dt.datetime(2026, 2, 2, 23, 59, 59)
    rows = [(1, "A", t0, 5.0, 1), (2, "A", t0 + dt.timedelta(seconds=2), 6.0, 2)]
    daily = B.bars_from_trades(_trades(spark, rows), "1d").orderBy("ts").collect()
    assert [r.ts for r in daily] == [dt.datetime(2026, 2, 2), dt.datetime(2026, 2, 3)]
    minute = B.bars_from_trades(_trades(spark, rows), "1m").collect()
    assert len(minute) == 2


def test_bars_from_trades_plan_shuffles_on_seq_then_bar(spark, small_dir):
    plan = J.bars_from_trades(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and "seq#" in exchanges[1] and "(ticker#" in exchanges[0]


def test_latest_version_keeps_latest_fetch(spark):
    t = dt.datetime(2026, 1, 5, 5, 0)
    rows = [
        ("A", "1d", t, 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2026, 1, 5, 6)),
        ("A", "1d", t, 1.0, 1.0, 1.0, 2.0, 11, dt.datetime(2026, 1, 5, 7)),
        ("A", "1d", t, 1.0, 1.0, 1.0, 2.0, 11, dt.datetime(2026, 1, 5, 7)),
    ]
    df = spark.createDataFrame(rows, "ticker string, interval string, ts timestamp, open double, high double, low double, close double, volume bigint, fetched_at timestamp")
    got = B.latest_version(df).collect()
    assert len(got) == 1 and got[0].close == 2.0 and got[0].volume == 11


def test_lookback_periods_are_calendar(spark):
    as_of = dt.datetime(2026, 2, 27, 5, 0)
    df = spark.createDataFrame(
        [(dt.datetime(2025, 8, 27, 5, 0),), (dt.datetime(2025, 8, 27, 5, 1),), (as_of,), (dt.datetime(2026, 2, 28),)], "ts timestamp"
    )
    kept = sorted(r.ts for r in B.lookback_filter(df, "6mo", as_of).collect())
    assert kept == [dt.datetime(2025, 8, 27, 5, 1), as_of]
    assert B.lookback_filter(df, "5d", None).count() == 0


def test_history_fetch_pushes_filters_to_scan(spark, small_dir):
    plan = J.history_fetch(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(ticker" in plan


def test_merging_batches_in_any_order_keeps_the_latest_versions(spark, odd_dir, tmp_path):
    bars = load_table(spark, odd_dir, "bars")
    store = str(tmp_path / "store")
    middle = bars.agg(F.percentile_approx(F.unix_micros("fetched_at"), 0.5)).first()[0]
    later = F.unix_micros("fetched_at") > middle
    for batch in (bars.where(later), bars.where(~later)):
        merge_batch(spark, store, batch)
    files = sorted(f.name for f in tmp_path.rglob("part-*"))
    merge_batch(spark, store, bars)
    assert sorted(f.name for f in tmp_path.rglob("part-*")) == files
    assert_frames_match(read_store(spark, store), run_sql(odd_dir, J.BARS_LATEST_VERSION_SQL), ["ticker", "interval", "ts"])
    assert_frames_match(J.bars_merge(spark, odd_dir), run_sql(odd_dir, J.BARS_LATEST_VERSION_SQL), ["ticker", "interval", "ts"])
