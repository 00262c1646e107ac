"""A distributed Isolation Forest (Liu, Ting and Zhou, ICDM 2008).

Fitting
    1. Each tree draws a seeded 64-bit hash for every training row and keeps the
       ``sample_size`` rows with the lowest, a uniform sample without
       replacement. Rows that stand no chance are left out where they are
       read. The result does not depend on how the data is partitioned.
    2. ``groupBy("tree_id").applyInPandas`` grows one tree per group with
       NumPy. A node picks a random feature that varies in the node and a
       threshold uniform between that feature's minimum and maximum there;
       ``x <= threshold`` goes left. A node is a leaf at the depth limit
       ``ceil(log2(sample_size))``, with one row, or when its rows are all
       equal. Nodes are heap-numbered: root 1, children ``2n`` and
       ``2n + 1``. The forest has at most ``n_trees * 2**(depth+1)`` nodes
       whatever the data size, so it is collected to the driver.

Scoring
    The node arrays are broadcast once and walked level by level with NumPy
    inside a ``pandas_udf``: a stateless, Arrow-batched map that also runs on
    streams. Path length is ``leaf depth + c(leaf size)`` and the score is
    ``-2 ** (-mean path / c(sample_size))`` in ``[-1, 0)``; lower is more
    anomalous. Rows with a missing or non-finite feature get a NULL score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pandas_udf

from barwatch.models.scaler import Scaler

EULER_GAMMA = 0.5772156649

NODE_SCHEMA = "tree_id int, node_id int, depth int, feature int, threshold double, size int"

DEFAULT_TREES = 100
DEFAULT_SAMPLES = 256
DEFAULT_SEED = 42
DEFAULT_CONTAMINATION = 0.05
#: Quantile sketches are off by one part in this many of all rows at most.
SKETCH_ACCURACY = 10_000
#: Rows that walk down the trees together.
BLOCK_ROWS = 2048


def average_path_length(n: float) -> float:
    """c(n): the mean path length of an unsuccessful search in a binary search tree of n rows."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def depth_limit(sample_size: int) -> int:
    return int(math.ceil(math.log2(max(sample_size, 2))))


@dataclass
class ForestModel:
    """Scaler, trees and cut-off of a fitted model; small enough to broadcast."""

    scaler: Scaler
    nodes: pd.DataFrame
    n_trees: int
    sample_size: int
    seed: int
    contamination: float = DEFAULT_CONTAMINATION
    cutoff: float | None = None
    bar_interval: str | None = None
    _arrays: tuple | None = field(default=None, repr=False, compare=False)

    @property
    def max_depth(self) -> int:
        return depth_limit(self.sample_size)

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Dense per-tree node arrays: split feature (-1 at leaves), threshold, leaf path length."""
        if self._arrays is None:
            slots = 2 ** (self.max_depth + 1)
            feat = np.full((self.n_trees, slots), -1, dtype=np.int64)
            thr = np.zeros((self.n_trees, slots), dtype=np.float64)
            path = np.zeros((self.n_trees, slots), dtype=np.float64)
            nd = self.nodes
            t = nd["tree_id"].to_numpy(dtype=np.int64)
            n = nd["node_id"].to_numpy(dtype=np.int64)
            is_split = nd["feature"].notna().to_numpy()
            feat[t[is_split], n[is_split]] = nd["feature"][is_split].to_numpy(dtype=np.int64)
            thr[t[is_split], n[is_split]] = nd["threshold"][is_split].to_numpy(dtype=np.float64)
            leaf_t, leaf_n = t[~is_split], n[~is_split]
            depth = nd["depth"][~is_split].to_numpy(dtype=np.float64)
            size = nd["size"][~is_split].to_numpy(dtype=np.float64)
            path[leaf_t, leaf_n] = depth + np.array([average_path_length(s) for s in size])
            self._arrays = (feat, thr, path)
        return self._arrays


def tree_grower(seed: int, sample_size: int, max_depth: int):
    """A function that grows one tree from the rows drawn for it."""

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(pdf["tree_id"].iloc[0])
        chosen = pdf.sort_values(["_r", "_k"], kind="mergesort").head(sample_size)
        X = np.stack(chosen["x"].to_numpy()).astype(np.float64)
        rng = np.random.default_rng([seed, tree_id])
        rows = []
        stack = [(1, 0, np.arange(X.shape[0]))]
        while stack:
            node_id, depth, idx = stack.pop()
            n = idx.size
            if depth >= max_depth or n <= 1:
                rows.append((tree_id, node_id, depth, None, None, n))
                continue
            sub = X[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            varying = np.flatnonzero(hi > lo)
            if varying.size == 0:
                rows.append((tree_id, node_id, depth, None, None, n))
                continue
            f = int(varying[rng.integers(varying.size)])
            thr = float(rng.uniform(lo[f], hi[f]))
            if not thr < hi[f]:
                thr = float(lo[f])
            goes_left = sub[:, f] <= thr
            rows.append((tree_id, node_id, depth, f, thr, n))
            stack.append((2 * node_id + 1, depth + 1, idx[~goes_left]))
            stack.append((2 * node_id, depth + 1, idx[goes_left]))
        out = pd.DataFrame(rows, columns=["tree_id", "node_id", "depth", "feature", "threshold", "size"])
        out["feature"] = out["feature"].astype("Int32")
        out["threshold"] = out["threshold"].astype("float64")
        return out

    return grow


def grow_forest(
    rows: DataFrame,
    key_columns: list[str],
    vector: str = "x",
    n_trees: int = DEFAULT_TREES,
    max_samples: int = DEFAULT_SAMPLES,
    seed: int = DEFAULT_SEED,
    n_rows: int | None = None,
) -> tuple[pd.DataFrame, int]:
    """Grow the trees on ``rows[vector]`` and return (node rows, sample size).

    ``key_columns`` identify a row; they seed the sampling hashes, so the
    same rows give the same forest however the table is split.
    """
    n = rows.count() if n_rows is None else n_rows
    if n < 2:
        raise ValueError(f"an isolation forest needs at least two rows, got {n}")
    sample_size = min(max_samples, n)
    keys = [F.col(k) for k in key_columns]
    # Each tree draws a number for every row and takes the rows with the lowest. Rows far above what
    # the sample needs are left out where they are read: eight standard deviations leave enough in any case.
    share = min(1.0, (sample_size + 8 * sample_size**0.5 + 8) / n)
    limit = int(-(2**63) + share * (2**64 - 1025))
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))
    drawn = F.transform(trees, lambda t: F.struct(t.alias("tree_id"), F.xxhash64(F.lit(seed), t, *keys).alias("_r")))
    candidates = rows.select(
        F.col(vector).alias("x"),
        F.xxhash64(F.lit(seed + 1), *keys).alias("_k"),
        F.explode(F.filter(drawn, lambda d: d["_r"] <= limit)).alias("_d"),
    ).select("_d.tree_id", "x", "_d._r", "_k")
    grow = tree_grower(seed, sample_size, depth_limit(sample_size))
    nodes = candidates.groupBy("tree_id").applyInPandas(grow, NODE_SCHEMA).toPandas()
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    return nodes, sample_size


def score_matrix(X: np.ndarray, model: ForestModel, arrays=None) -> np.ndarray:
    """Scores of raw (unscaled) feature rows; NaN where a feature is missing or infinite."""
    feat, thr, path = arrays if arrays is not None else model.arrays()
    X = np.asarray(X, dtype=np.float64)
    n = X.shape[0]
    out = np.full(n, np.nan)
    if n == 0:
        return out
    valid = np.isfinite(X).all(axis=1)
    means = np.asarray(model.scaler.means)
    scales = np.asarray(model.scaler.scales)
    Xs = np.where(valid[:, None], (np.where(valid[:, None], X, 0.0) - means) / scales, 0.0)
    trees = np.arange(feat.shape[0])[None, :]
    mean_path = np.empty(n)
    # A block at a time, since every row stands at one node in each tree.
    for at in range(0, n, BLOCK_ROWS):
        block = Xs[at : at + BLOCK_ROWS]
        rows = np.arange(len(block))[:, None]
        node = np.ones((len(block), feat.shape[0]), dtype=np.int64)
        for _ in range(model.max_depth):
            f = feat[trees, node]
            leaf = f < 0
            if leaf.all():
                break
            value = block[rows, np.where(leaf, 0, f)]
            right = (value > thr[trees, node]).astype(np.int64)
            node = np.where(leaf, node, 2 * node + right)
        mean_path[at : at + BLOCK_ROWS] = path[trees, node].mean(axis=1)
    scores = -np.power(2.0, -mean_path / average_path_length(model.sample_size))
    out[valid] = scores[valid]
    return out


def _shared(spark: SparkSession, value):
    """Ship a read-only value to executors once per job where the session allows it."""
    try:
        bc = spark.sparkContext.broadcast(value)
        return lambda: bc.value
    except Exception:
        return lambda: value


def score_column(spark: SparkSession, model: ForestModel, features: list[str] | None = None) -> Column:
    """A column with each row's anomaly score, computed from its raw features."""
    cols = list(features or model.scaler.features)
    payload = (model.scaler, model.arrays(), model.sample_size)
    get = _shared(spark, payload)

    @pandas_udf("double")
    def anomaly_score(*series: pd.Series) -> pd.Series:
        scaler, arrays, sample_size = get()
        local = ForestModel(scaler=scaler, nodes=pd.DataFrame(), n_trees=arrays[0].shape[0], sample_size=sample_size, seed=0)
        X = np.column_stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in series])
        s = score_matrix(X, local, arrays)
        return pd.Series(s).where(~np.isnan(s), None)

    return anomaly_score(*[F.col(c).cast("double") for c in cols])


def verdict_columns(score: Column, cutoff: float) -> dict[str, Column]:
    """anomaly = -1 when the score is strictly below the cut-off, else 1; NULL with the score."""
    anomaly = F.when(score.isNull(), F.lit(None)).when(score < F.lit(cutoff), F.lit(-1)).otherwise(F.lit(1)).cast("int")
    return {"anomaly": anomaly, "is_anomaly": anomaly == F.lit(-1)}


def exact_cutoff(scores: DataFrame, column: str = "anomaly_score", contamination: float = DEFAULT_CONTAMINATION) -> float:
    """Linearly interpolated ``contamination`` quantile of the training scores.

    A quantile sketch brackets the two scores around the quantile's rank, and only
    those inside the bracket are put in order, so no task holds all scores.
    """
    known = scores.select(F.col(column).alias("score")).where(F.col("score").isNotNull())
    n = known.count()
    if not n:
        raise ValueError("no training scores to set a cut-off from")
    # The sketch is off by n / SKETCH_ACCURACY ranks at most.
    margin = 2 / SKETCH_ACCURACY + 2 / n
    ends = [max(0.0, contamination - margin), min(1.0, contamination + margin)]
    low, high = known.agg(F.percentile_approx("score", ends, SKETCH_ACCURACY)).first()[0]
    below = known.where(F.col("score") < low).count()
    inside = known.where(F.col("score").between(low, high)).groupBy("score").agg(F.count("*").alias("n"))
    inside = inside.withColumn("up_to", F.sum("n").over(Window.orderBy("score")) + below)
    position = (n - 1) * contamination
    before, after = math.floor(position), math.ceil(position)
    lower, upper = inside.agg(*[F.min(F.when(F.col("up_to") > rank, F.col("score"))) for rank in (before, after)]).first()
    return lower if lower == upper else (after - position) * lower + (position - before) * upper


def approx_cutoff(
    scores: DataFrame, column: str = "anomaly_score", contamination: float = DEFAULT_CONTAMINATION, accuracy: int = SKETCH_ACCURACY
) -> float:
    """Cut-off from a mergeable quantile sketch, for training sets too large for the exact buffer.

    The rank error is about ``N / accuracy``.
    """
    value = scores.agg(F.percentile_approx(F.col(column), F.lit(contamination), F.lit(accuracy))).first()[0]
    if value is None:
        raise ValueError("no training scores to set a cut-off from")
    return float(value)


def score_vectors_column(spark: SparkSession, model: ForestModel, vectors: Column) -> Column:
    """Scores of every vector in an ``array<array<double>>`` column, in order.

    The vectors of an Arrow batch are scored as one matrix, whatever requests they
    belong to, with no explode and no shuffle, and never become Python objects.
    """
    payload = (model.scaler, model.arrays(), model.sample_size)
    get = _shared(spark, payload)
    width = len(model.scaler.features)

    @arrow_udf("array<double>")
    def vector_scores(batch: pa.Array) -> pa.Array:
        scaler, arrays, sample_size = get()
        local = ForestModel(scaler=scaler, nodes=pd.DataFrame(), n_trees=arrays[0].shape[0], sample_size=sample_size, seed=0)
        each = batch.flatten()
        X = np.full((len(each), width), np.nan)
        X[each.is_valid().to_numpy(zero_copy_only=False)] = each.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        scores = pa.array(score_matrix(X, local, arrays), from_pandas=True)
        sizes = pc.fill_null(pc.list_value_length(batch), 0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        return pa.ListArray.from_arrays(ends, scores, mask=batch.is_null())

    return vector_scores(vectors)
