"""Saving and loading a fitted model as three small Parquet tables.

``scaler``  position, feature, mean, scale
``nodes``   tree_id, node_id, depth, feature, threshold, size (leaves: NULL feature)
``meta``    n_trees, sample_size, seed, contamination, cutoff, bar_interval

Tables rather than a pickle: any engine can read them, and they survive
library upgrades.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from barwatch.models.forest import NODE_SCHEMA, ForestModel
from barwatch.models.scaler import Scaler

META_SCHEMA = "n_trees int, sample_size int, seed bigint, contamination double, cutoff double, bar_interval string"


def model_save(spark: SparkSession, model: ForestModel, path: str) -> str:
    """Overwrite the model tables under ``path``."""
    model.scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "scaler"))
    nodes = [
        (
            int(r.tree_id), int(r.node_id), int(r.depth),
            None if r.feature is None or r.feature != r.feature else int(r.feature),
            None if r.threshold is None or r.threshold != r.threshold else float(r.threshold),
            int(r.size),
        )
        for r in model.nodes.astype(object).itertuples(index=False)
    ]
    spark.createDataFrame(nodes, NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "nodes"))
    meta = [(model.n_trees, model.sample_size, model.seed, model.contamination, model.cutoff, model.bar_interval)]
    spark.createDataFrame(meta, META_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "meta"))
    return path


def model_load(spark: SparkSession, path: str) -> ForestModel:
    """Read the model tables once; the result is broadcast by the scoring operators."""
    scaler = Scaler.from_rows(spark.read.parquet(os.path.join(path, "scaler")).collect())
    nodes = spark.read.schema(NODE_SCHEMA).parquet(os.path.join(path, "nodes")).toPandas()
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    meta = spark.read.schema(META_SCHEMA).parquet(os.path.join(path, "meta")).first()
    return ForestModel(
        scaler=scaler,
        nodes=nodes,
        n_trees=int(meta["n_trees"]),
        sample_size=int(meta["sample_size"]),
        seed=int(meta["seed"]),
        contamination=float(meta["contamination"]),
        cutoff=None if meta["cutoff"] is None else float(meta["cutoff"]),
        bar_interval=meta["bar_interval"],
    )
