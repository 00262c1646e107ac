"""Reports and training results against values worked out by hand or by plain NumPy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwatch.models import forest as FO
from barwatch.plans import hourly_jobs, model_jobs, report_jobs, request_jobs
from barwatch.schemas import FEATURES


@pytest.mark.parametrize("n", [1, 2, 20, 21, 3000])
def test_exact_cutoff_is_the_interpolated_quantile(spark, n):
    scores = np.round(np.random.default_rng(n).normal(size=n), 2)
    df = spark.createDataFrame([(float(s),) for s in scores] + [(None,)], "anomaly_score double")
    assert FO.exact_cutoff(df) == pytest.approx(np.quantile(scores, 0.05), abs=1e-12)


def test_training_flags_exactly_the_rows_below_the_cutoff(spark, small_dir):
    rows = model_jobs.train_model(spark, small_dir).toPandas()
    cutoff = np.quantile(rows["anomaly_score"], 0.05)
    assert model_jobs.forest_threshold(spark, small_dir).first()[0] == pytest.approx(cutoff, abs=1e-12)
    assert (rows["is_anomaly"] == (rows["anomaly_score"] < cutoff)).all()
    assert (rows["anomaly"] == np.where(rows["is_anomaly"], -1, 1)).all()
    approx = model_jobs.forest_threshold_approx(spark, small_dir).first()[0]
    assert 0.04 <= (rows["anomaly_score"] < approx).mean() <= 0.06


def test_anomaly_rate(spark):
    scored = spark.createDataFrame([("A", True), ("A", False), ("A", None), ("A", False), ("B", False)], "ticker string, is_anomaly boolean")
    assert {tuple(r) for r in model_jobs.rate_by_ticker(scored).collect()} == {("A", 4, 1, 25.0), ("B", 1, 0, 0.0)}


def test_run_report(spark):
    at = dt.datetime(2024, 5, 1, 12)
    rows = [(1, at, "A", "t1", 2.0, -0.7, True), (1, at, "A", "t2", 3.0, -0.4, False), (1, at, "B", "t1", 4.0, -0.5, False)]
    schema = "file_id long, written_at timestamp, ticker string, datetime string, close double, anomaly_score double, is_anomaly boolean"
    report = hourly_jobs.run_reports(spark.createDataFrame(rows, schema)).first()
    assert (report["total_data_points"], report["anomalies_detected"], report["anomaly_rate"]) == (3, 1, 33.33)
    assert report["run_timestamp"] == "2024-05-01T12:00:00.000000"
    assert [tuple(a) for a in report["anomalies"]] == [("A", "t1", 2.0, -0.7)]


def test_stream_answers_requests_like_the_batch_job(spark, small_dir):
    batch = {r["request_id"]: r for r in request_jobs.score_requests(spark, small_dir).collect()}
    streamed = {r["request_id"]: r for r in request_jobs.stream_score_requests(spark, small_dir).collect()}
    assert batch == streamed
    for r in batch.values():
        assert r["status"] in (200, 400, 500) and (r["total_instances"] is None) == (r["status"] != 200)


def test_headline_figures_by_period(spark, small_dir):
    rows = report_jobs.kpi_snapshot_all_periods(spark, small_dir).toPandas()
    shown = rows[rows["period"] == "6mo"].drop(columns=["period", "bars"]).sort_values("ticker").reset_index(drop=True)
    dashboard = model_jobs.dashboard_kpis(spark, small_dir).toPandas().sort_values("ticker").reset_index(drop=True)
    assert len(shown) and shown.round(9).equals(dashboard.round(9))
    bars = rows.pivot(index="ticker", columns="period", values="bars").fillna(0)[list(report_jobs.SNAPSHOT_PERIODS)]
    assert (bars.diff(axis=1).iloc[:, 1:] >= 0).all().all()


def test_effects_of_features_on_scores(spark, small_dir):
    model = model_jobs.fit_model(spark, small_dir).model
    flagged = model_jobs.scored_interval(spark, small_dir, "1d").where("is_anomaly").toPandas().set_index(["ticker", "ts"])
    got = report_jobs.anomaly_explanations(spark, small_dir).toPandas()
    assert len(got) == 5 * len(flagged) > 0
    for key, rows in got.groupby(["ticker", "ts"]):
        bar = flagged.loc[key, FEATURES].to_numpy(float)
        changed = np.tile(bar, (5, 1))
        np.fill_diagonal(changed, model.scaler.means)
        effects = dict(zip(FEATURES, FO.score_matrix(changed, model) - flagged.loc[key, "anomaly_score"]))
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        assert rows["feature"].tolist() == sorted(FEATURES, key=lambda f: -effects[f])
        assert np.allclose(rows["effect"], [effects[f] for f in rows["feature"]])


def test_distances_between_distributions(spark):
    rng = np.random.default_rng(2)
    values = {"old": np.round(rng.normal(size=500), 1), "new": np.round(rng.normal(0.5, 1, 300), 1), "none": np.zeros(0)}
    rows = [(s, "x", float(v)) for s, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "source string, feature string, value double").repartition(4)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = {r["source"]: r for r in report_jobs.distribution_distances(df, "old", ["new", "none"]).collect()}
    at = np.unique(np.concatenate(list(values.values())))
    old, new = ((values[s][:, None] <= at).mean(0) for s in ("old", "new"))
    assert got["new"]["distance"] == pytest.approx(np.abs(old - new).max())
    assert got["new"]["source_mean"] == pytest.approx(values["new"].mean())
    assert (got["new"]["base_values"], got["new"]["source_values"]) == (500, 300)
    assert got["none"]["source_values"] == 0 and got["none"]["distance"] is None and got["none"]["source_mean"] is None


def test_drift_covers_each_source_and_feature(spark, small_dir):
    got = report_jobs.feature_drift(spark, small_dir)
    assert got.count() == 10 and got.where(F.col("distance").between(0, 1)).count() == 10
