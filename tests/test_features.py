"""Rolling features: small golden cases, checks against the definitions, equivalent SQL."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pandas as pd
import pytest

from barwatch.operators import features as FE
from barwatch.plans import feature_jobs as J
from frames import assert_frames_match, run_sql

SCHEMA = "ticker string, interval string, ts timestamp, close double, volume bigint"


def _series(spark, closes, volumes, ticker="A"):
    t0 = dt.datetime(2026, 1, 1)
    rows = [(ticker, "1d", t0 + dt.timedelta(days=i), c, v) for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, SCHEMA)


def test_lenient_golden_case(spark):
    df = _series(spark, [10.0, 12.0, 11.0, 13.0, 14.0, 20.0], [100, 100, 400, 200, 200, 1000])
    got = FE.features_lenient(df).orderBy("ts").toPandas()
    assert np.allclose(got["rolling_avg_close"], [10, 11, 11, 11.5, 12, 14])
    assert np.allclose(got["volatility"], [0, 1.414214, 1.0, 1.290994, 1.581139, 3.535534], atol=1e-6)
    assert np.allclose(got["pct_change"], [0, 0.2, -0.083333, 0.181818, 0.076923, 0.428571], atol=1e-6)
    assert np.allclose(got["volume_zscore"], [0, 0, 1.154701, 0, 0, 1.935282], atol=1e-6)


def test_strict_needs_full_frames(spark):
    df = _series(spark, [10.0, 12.0, 11.0, 13.0, 14.0, 20.0], [100, 100, 400, 200, 200, 1000])
    got = FE.with_strict_features(df).orderBy("ts").toPandas()
    assert got["rolling_avg_close"].isna().tolist() == [True] * 4 + [False] * 2
    assert got["volume_zscore"].isna().all()
    assert FE.features_strict(df).count() == 0


@pytest.mark.parametrize("n,expected", [(19, 0), (20, 1), (21, 2)])
def test_strict_warm_up(spark, n, expected):
    df = _series(spark, [float(10 + i % 3) for i in range(n)], [100 + 7 * i for i in range(n)])
    assert FE.features_strict(df).count() == expected


def test_gaps_and_zero_closes(spark):
    got = FE.with_strict_features(_series(spark, [10.0, None, 11.0], [1, 2, 3])).orderBy("ts").toPandas()
    assert pd.isna(got["pct_change"][0]) and got["pct_change"][1] == 0.0 and abs(got["pct_change"][2] - 0.1) < 1e-12
    z = FE.with_strict_features(_series(spark, [0.0, 5.0], [1, 1])).orderBy("ts").toPandas()
    assert pd.isna(z["pct_change"][1])
    zl = FE.with_lenient_features(_series(spark, [0.0, 5.0], [1, 1])).orderBy("ts").toPandas()
    assert zl["pct_change"][1] == 0.0


def test_constant_volume(spark):
    df = _series(spark, [float(i + 1) for i in range(20)], [500] * 20)
    strict = FE.with_strict_features(df).orderBy("ts").toPandas()
    assert strict["volume_zscore"].isna().all()
    lenient = FE.with_lenient_features(df).orderBy("ts").toPandas()
    assert (lenient["volume_zscore"] == 0).all()


def _mean_sd(values):
    """Mean and sample deviation of the values present, None where there are too few."""
    mean = statistics.fmean(values) if values else None
    return mean, statistics.stdev(values) if len(values) > 1 else None


def _by_definition(series):
    """Expected features of one time-ordered list of (close, volume), worked out bar by bar."""
    rows = []
    for i, (_, volume) in enumerate(series):
        closes = [c for c, _ in series[max(0, i - 4) : i + 1] if c is not None]
        volumes = [v for _, v in series[max(0, i - 19) : i + 1] if v is not None]
        now = next((c for c, _ in reversed(series[: i + 1]) if c is not None), None)
        before = next((c for c, _ in reversed(series[:i]) if c is not None), None)
        change = (now - before) / before if before else None
        (mean, sd), (usual, spread) = _mean_sd(closes), _mean_sd(volumes)
        surprise = (volume - usual) / spread if volume is not None and spread else None
        full, long_full = len(closes) == 5, len(volumes) == 20
        strict = [mean if full else None, sd if full else None, change, surprise if long_full else None]
        rows.append(strict + [mean, sd or 0.0, change or 0.0, surprise or 0.0])
    return rows


def test_matches_definition_on_random_series(spark):
    rng = random.Random(7)
    rows = []
    t0 = dt.datetime(2025, 1, 1)
    for ticker in ["A", "B", "c "]:
        for i in range(rng.randint(1, 60)):
            close = None if rng.random() < 0.1 else rng.choice([0.0, 10.0, 10.0, rng.uniform(1, 50)])
            volume = None if rng.random() < 0.1 else rng.choice([100, 100, rng.randint(0, 1000)])
            rows.append((ticker, "1d", t0 + dt.timedelta(days=i), close, volume))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    got = FE.with_lenient_features(FE.with_strict_features(df).withColumnsRenamed(
        {"rolling_avg_close": "m_s", "volatility": "s_s", "pct_change": "p_s", "volume_zscore": "z_s"}
    )).toPandas().sort_values(["ticker", "ts"]).reset_index(drop=True)
    expected = []
    for ticker in sorted({r[0] for r in rows}):
        ordered = sorted((r for r in rows if r[0] == ticker), key=lambda r: r[2])
        expected += _by_definition([(r[3], r[4]) for r in ordered])
    ref = pd.DataFrame(expected, columns=["m_s", "s_s", "p_s", "z_s", "m_l", "s_l", "p_l", "z_l"], dtype=float)
    pairs = {"m_s": "m_s", "s_s": "s_s", "p_s": "p_s", "z_s": "z_s", "rolling_avg_close": "m_l",
             "volatility": "s_l", "pct_change": "p_l", "volume_zscore": "z_l"}
    for mine, theirs in pairs.items():
        a, b = got[mine].astype(float).to_numpy(), ref[theirs].astype(float).to_numpy()
        assert np.array_equal(np.isnan(a), np.isnan(b)), mine
        assert np.allclose(a[~np.isnan(a)], b[~np.isnan(b)], atol=1e-7), mine


def test_features_share_one_exchange(spark, small_dir):
    plan = J.features_lenient(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


SINGLE = [
    (J.rolling_mean_strict, J.ROLLING_MEAN_STRICT_SQL),
    (J.rolling_std_strict, J.ROLLING_STD_STRICT_SQL),
    (J.pct_change_strict, J.PCT_CHANGE_STRICT_SQL),
    (J.volume_zscore_strict, J.VOLUME_ZSCORE_STRICT_SQL),
    (J.rolling_mean_lenient, J.ROLLING_MEAN_LENIENT_SQL),
    (J.rolling_std_lenient, J.ROLLING_STD_LENIENT_SQL),
    (J.pct_change_lenient, J.PCT_CHANGE_LENIENT_SQL),
    (J.volume_zscore_lenient, J.VOLUME_ZSCORE_LENIENT_SQL),
    (J.features_strict, J.FEATURES_STRICT_SQL),
    (J.features_lenient, J.FEATURES_LENIENT_SQL),
]


@pytest.mark.parametrize("job,sql", SINGLE, ids=[s[0].__name__ for s in SINGLE])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_frames_match(job(spark, odd_dir), run_sql(odd_dir, sql), ["ticker", "interval", "ts"], rel=1e-7, abs_=1e-7)
