"""Backfills and the backtest against plain recomputation of every run, month and minute."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwatch.functions.json_text import check_fetch_file_apart
from barwatch.models import forest as FO
from barwatch.models.scaler import Scaler
from barwatch.operators.bars import prices_nan_to_null
from barwatch.plans import backtest_jobs, hourly_jobs
from barwatch.plans.bar_jobs import complete_history
from barwatch.schemas import BARS, FEATURES, TRADES

UTC = dt.timezone.utc


def _hourly_bars() -> pd.DataFrame:
    """Made-up hourly bars: one ticker trades daily, one skips sessions, one stops early."""
    rng = np.random.default_rng(8)
    rows = []
    for ticker, days in (("A", range(9)), ("B", (0, 2, 3, 7, 8)), ("C", (1, 2))):
        for day in days:
            for hour in range(int(rng.integers(1, 6))):
                close = None if rng.random() < 0.1 else float(rng.normal(50, 5))
                rows.append((ticker, dt.datetime(2024, 3, 5 + day, 14 + hour, 30, tzinfo=UTC), close, int(rng.integers(1, 900))))
    return pd.DataFrame(rows, columns=["ticker", "ts", "close", "volume"])


def test_each_missed_run_is_reported_as_it_would_have_been(spark):
    bars = _hourly_bars()
    score = lambda rows: rows.withColumn("anomaly_score", -F.col("volume_zscore")).withColumn(
        "is_anomaly", F.when(F.col("close").isNotNull(), F.col("anomaly_score") < -1)
    )
    stored = spark.createDataFrame(bars, "ticker string, ts timestamp, close double, volume long")
    runs, listed = hourly_jobs.backfill_reports(prices_nan_to_null(stored, ["close"]), score)
    expected, flagged = [], set()
    for at in sorted(bars["ts"].unique()):
        rows = 0
        seen = bars[bars["ts"] <= at]
        found = set()
        for ticker, own in seen.groupby("ticker"):
            session = own["ts"].dt.tz_convert("America/New_York").dt.date
            own = own[session.isin(sorted(session.unique())[-5:])].sort_values("ts")
            frame = own["volume"].rolling(20, min_periods=1)
            z = ((own["volume"] - frame.mean()) / frame.std().fillna(1.0).replace(0.0, np.nan)).fillna(0.0)
            rows += len(own)
            found |= {(at, ticker, ts) for ts in own["ts"][(z > 1) & own["close"].notna()]}
        expected.append((at, seen["ticker"].nunique(), rows, len(found), round(100 * len(found) / rows + 1e-9, 2)))
        flagged |= found
    got = runs.toPandas().sort_values("run_at")
    got["run_at"] = got["run_at"].dt.tz_localize("UTC")
    assert [tuple(r) for r in got.itertuples(index=False)] == expected
    rows = listed.toPandas()
    assert len(rows) == len(flagged) > 20
    assert {(a.tz_localize("UTC"), t, b.tz_localize("UTC")) for a, t, b in zip(rows["run_at"], rows["ticker"], rows["ts"])} == flagged


def test_hourly_backfill_agrees_with_the_latest_run(spark, small_dir, tmp_path):
    runs = hourly_jobs.hourly_backfill(spark, small_dir, str(tmp_path / "reports"))
    last = runs.orderBy(F.desc("run_at")).first()
    assert last["total_data_points"] == hourly_jobs.hourly_fetch_records(spark, small_dir, output=str(tmp_path / "raw")).count()
    reports = spark.read.json(str(tmp_path / "reports"))
    assert reports.count() == runs.count()
    assert reports.where("size(anomalies) <> anomalies_detected").isEmpty()


def test_provider_values_are_kept_and_gaps_filled_from_trades(spark):
    at = [dt.datetime(2024, 3, 5, 15, m) for m in range(4)]
    nan, early, late = float("nan"), dt.datetime(2024, 3, 6), dt.datetime(2024, 3, 7)
    bars = [
        ("AB", "1m", at[0], 1.0, 2.0, 0.5, 9.0, 5, early),
        ("AB", "1m", at[0], 1.0, nan, 0.5, nan, 0, late),
        ("AB", "1m", at[1], None, None, None, None, None, early),
        ("ab", "1m", at[2], 7.0, 7.0, 7.0, 7.0, 7, early),
        ("AB", "1h", at[3], 1.0, 1.0, 1.0, 1.0, 1, early),
    ]
    second = dt.timedelta(seconds=1)
    trades = [
        (1, " ab", at[0], 3.0, 10), (2, "AB ", at[0] + second, 4.0, 20), (2, "AB ", at[0] + second, 4.0, 20),
        (3, "AB", at[2], 5.0, None), (4, "AB", at[1], 0.0, 9),
    ]
    got = complete_history(spark.createDataFrame(bars, BARS), spark.createDataFrame(trades, TRADES)).collect()
    assert sorted(tuple(r) for r in got if r.close is not None) == [
        ("AB", at[0], 1.0, 4.0, 0.5, 4.0, 0, 2),
        ("AB", at[2], 5.0, 5.0, 5.0, 5.0, 0, 5),
        ("ab", at[2], 7.0, 7.0, 7.0, 7.0, 7, 0),
    ]
    assert [tuple(r) for r in got if r.close is None] == [("AB", at[1], None, None, None, None, None, 0)]


def test_each_month_is_scored_by_a_model_of_the_two_years_before(spark):
    rng = np.random.default_rng(4)
    days = pd.date_range("2021-01-05", "2023-07-20", freq="7D")
    rows = pd.DataFrame([(t, d.to_pydatetime(), *rng.normal(size=5).tolist()) for d in days for t in "ABC"], columns=["ticker", "ts", *FEATURES])
    df = spark.createDataFrame(rows, "ticker string, ts timestamp, " + ", ".join(f"{f} double" for f in FEATURES))
    got = backtest_jobs.backtest(df, n_trees=10, samples=128).toPandas()
    kept = 0
    for month in pd.date_range("2021-01-01", "2023-07-01", freq="MS"):
        train = rows[(rows["ts"] < month) & (rows["ts"] >= month - pd.DateOffset(years=2))]
        own = got[got["month"] == month.date()]
        expected = rows[(rows["ts"] >= month) & (rows["ts"] < month + pd.DateOffset(months=1))]
        assert len(own) == (len(expected) if len(train) >= 128 else 0)
        if len(own):
            kept += 1
            assert set(own["train_rows"]) == {len(train)} and own["cutoff"].nunique() == 1
            assert (own["is_anomaly"] == (own["anomaly_score"] < own["cutoff"])).all()
    assert kept > 10
    # One month again, as a model of its own.
    month = pd.Timestamp("2023-05-01")
    train = rows[(rows["ts"] < month) & (rows["ts"] >= month - pd.DateOffset(years=2))]
    values = train[FEATURES].to_numpy()
    scaler = Scaler(tuple(FEATURES), tuple(values.mean(0)), tuple(values.std(0)))
    scaled = spark.createDataFrame([(r.ticker, r.ts.to_pydatetime(), x) for r, x in zip(train.itertuples(), ((values - values.mean(0)) / values.std(0)).tolist())], "ticker string, ts timestamp, x array<double>")
    nodes, size = FO.grow_forest(scaled, ["ticker", "ts"], n_trees=10, max_samples=128)
    model = FO.ForestModel(scaler, nodes, 10, size, FO.DEFAULT_SEED)
    own = got[got["month"] == month.date()].sort_values(["ticker", "ts"])
    expected = rows[rows["ts"].dt.strftime("%Y-%m") == "2023-05"].sort_values(["ticker", "ts"])
    assert own["cutoff"].iloc[0] == pytest.approx(np.quantile(FO.score_matrix(values, model), 0.05), abs=1e-9)
    assert own["anomaly_score"].to_numpy() == pytest.approx(FO.score_matrix(expected[FEATURES].to_numpy(), model), abs=1e-9)


def test_a_file_that_cannot_be_read_fails_alone(spark, small_dir, tmp_path):
    good = '[{"datetime": "2026-02-09 09:30:00-05:00", "close": 1.5, "volume": 2, "ticker": "A"}]'
    # Made up for this test: half a character, which is no text.
    half = good.replace('"A"', '"\\ud800"')
    assert [check_fetch_file_apart(b)["status"] for b in (good, half)] == ["ok", "failed"]
    tables = tmp_path / "tables"
    for name in ("bars", "instruments"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tables / f"{name}.parquet"))
    files = [(i, "runs/x/raw_data.json", dt.datetime(2026, 2, 9), body) for i, body in enumerate((good, half, good))]
    spark.createDataFrame(files, "file_id long, path string, written_at timestamp, body string").write.parquet(str(tables / "fetch_files.parquet"))
    before = hourly_jobs.hourly_detect_run(spark, small_dir)
    runs = {r.file_id: (r.status, r.total_data_points) for r in hourly_jobs.hourly_detect_run(spark, str(tables)).collect()}
    assert runs == {0: ("ok", 1), 1: ("failed", None), 2: ("ok", 1)}
    assert before.count() == spark.read.parquet(f"{small_dir}/fetch_files.parquet").count()
