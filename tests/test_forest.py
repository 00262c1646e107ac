"""Isolation Forest properties: path lengths, sampling, determinism, outliers, persistence."""

from __future__ import annotations

import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barwatch.models import forest as FO
from barwatch.models.scaler import Scaler, scaled_vector, scaler_fit
from barwatch.sources.model_store import model_load, model_save


def test_average_path_length():
    assert FO.average_path_length(1) == 0.0
    assert FO.average_path_length(2) == 1.0
    assert FO.average_path_length(3) == pytest.approx(1.207392, abs=1e-6)
    assert FO.average_path_length(4) == pytest.approx(1.851656, abs=1e-6)
    assert FO.average_path_length(256) == pytest.approx(10.244771, abs=1e-6)


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    s = scaler_fit(df, ["a", "b"])
    assert s.means == pytest.approx((2.0, 5.0))
    assert s.scales == pytest.approx((0.816497, 1.0), abs=1e-6)


def _table(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, 5))
    X[0] = [8, -8, 8, -8, 8]  # planted outlier
    rows = [(f"T{i % 7}", i, *map(float, x)) for i, x in enumerate(X)]
    return spark.createDataFrame(rows, "ticker string, k long, a double, b double, c double, d double, e double")


def _fit(spark, df, partitions):
    feats = ["a", "b", "c", "d", "e"]
    scaler = Scaler(tuple(feats), (0.0,) * 5, (1.0,) * 5)
    vec = df.repartition(partitions).select("ticker", "k", scaled_vector(scaler).alias("x"))
    nodes, psi = FO.grow_forest(vec, ["ticker", "k"], "x", n_trees=20, max_samples=64, seed=42)
    return FO.ForestModel(scaler=scaler, nodes=nodes, n_trees=20, sample_size=psi, seed=42)


def test_forest_is_partition_independent_and_well_formed(spark):
    df = _table(spark)
    a, b = _fit(spark, df, 1), _fit(spark, df, 7)
    assert a.nodes.equals(b.nodes)
    leaves = a.nodes[a.nodes["feature"].isna()]
    assert (leaves.groupby("tree_id")["size"].sum() == 64).all()
    assert a.nodes["depth"].max() <= FO.depth_limit(64)


def test_planted_outlier_scores_lowest_and_scores_are_bounded(spark):
    df = _table(spark)
    model = _fit(spark, df, 3)
    pdf = df.toPandas()
    scores = FO.score_matrix(pdf[["a", "b", "c", "d", "e"]].to_numpy(), model)
    assert np.argmin(scores) == 0
    assert ((scores >= -1) & (scores < 0)).all()
    with_nan = FO.score_matrix(np.array([[np.nan, 0, 0, 0, 0], [np.inf, 0, 0, 0, 0]]), model)
    assert np.isnan(with_nan).all()


def test_save_and_load_keep_scores(spark):
    df = _table(spark)
    model = _fit(spark, df, 2)
    model.cutoff = -0.55
    model.bar_interval = "1d"
    path = tempfile.mkdtemp(prefix="barwatch-model-")
    model_save(spark, model, path)
    back = model_load(spark, path)
    X = df.toPandas()[["a", "b", "c", "d", "e"]].to_numpy()
    assert np.array_equal(FO.score_matrix(X, model), FO.score_matrix(X, back))
    assert back.cutoff == -0.55 and back.bar_interval == "1d"


def test_spark_scores_equal_numpy_scores(spark):
    df = _table(spark)
    model = _fit(spark, df, 2)
    got = df.select("k", FO.score_column(spark, model, ["a", "b", "c", "d", "e"]).alias("s")).toPandas().sort_values("k")
    exp = FO.score_matrix(df.toPandas().sort_values("k")[["a", "b", "c", "d", "e"]].to_numpy(), model)
    assert np.allclose(got["s"].to_numpy(), exp)


def test_fit_rejects_single_row(spark):
    df = spark.createDataFrame([("A", 1, [0.0] * 5)], "ticker string, k long, x array<double>")
    with pytest.raises(ValueError):
        FO.grow_forest(df, ["ticker", "k"], "x")


def test_scoring_memory_does_not_grow_with_the_rows():
    rng = np.random.default_rng(1)
    nodes = pd.DataFrame(
        [(t, n, n // 2, 0 if n == 1 else None, 0.0 if n == 1 else None, 128) for t in range(100) for n in (1, 2, 3)],
        columns=["tree_id", "node_id", "depth", "feature", "threshold", "size"],
    )
    scaler = Scaler(("a", "b", "c", "d", "e"), (0.0,) * 5, (1.0,) * 5)
    model = FO.ForestModel(scaler=scaler, nodes=nodes, n_trees=100, sample_size=256, seed=0)
    X = rng.normal(size=(50_000, 5))
    parts = np.concatenate([FO.score_matrix(X[at : at + 999], model) for at in range(0, len(X), 999)])
    tracemalloc.start()
    scores = FO.score_matrix(X, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(scores, parts)
    assert peak < 40e6


def test_vectors_are_scored_in_place(spark):
    nodes = pd.DataFrame([(0, 1, 0, 0, 0.0, 3), (0, 2, 1, None, None, 1), (0, 3, 1, None, None, 2)], columns=["tree_id", "node_id", "depth", "feature", "threshold", "size"])
    model = FO.ForestModel(scaler=Scaler(("a", "b"), (0.0,) * 2, (1.0,) * 2), nodes=nodes, n_trees=1, sample_size=3, seed=0)
    low, high = FO.score_matrix(np.array([[-1.0, 0.0], [1.0, 0.0]]), model)
    rows = [(1, [[-1.0, 0.0], None, [1.0, None]]), (2, None), (3, []), (4, [[1.0, 0.0]])]
    df = spark.createDataFrame(rows, "k int, v array<array<double>>").coalesce(1)
    got = {r.k: r.s for r in df.select("k", FO.score_vectors_column(spark, model, F.col("v")).alias("s")).collect()}
    assert got == {1: [low, None, None], 2: None, 3: [], 4: [high]}
