"""Walk-forward backtest: how the model does on months that it wasn't fitted on.

Every month has a model of its own, fitted on the two years before it. All of them
are fitted at once: a row belongs to the training data of up to 24 months, each
(month, tree) pair is one group that grows a tree, and rows are scored by the model
of their month. A month's model takes about a megabyte, so ten years of history
send some 120 MB to the scoring tasks, however many instruments there are.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from barwatch.config import job_folder, prepare_session, run_folder
from barwatch.models import forest as FO
from barwatch.models.scaler import Scaler
from barwatch.operators import bars as B
from barwatch.operators import features as FE
from barwatch.plans.bar_jobs import watched_bars
from barwatch.schemas import FEATURES
from barwatch.sources.tables import input_version

TRAIN_MONTHS = 24
BACKTEST_COLUMNS = ["month", "ticker", "ts", "train_rows", "anomaly_score", "cutoff", "is_anomaly"]


def training_sets(rows: DataFrame, months: int = TRAIN_MONTHS) -> DataFrame:
    """Each row once for every ``month`` that it is training data of: those that begin after it, up to two years on."""
    own = F.date_trunc("month", "ts")
    last = F.date_trunc("month", F.col("ts") + F.make_ym_interval(F.lit(0), F.lit(months)))
    following = F.sequence(own + F.make_ym_interval(F.lit(0), F.lit(1)), last, F.make_ym_interval(F.lit(0), F.lit(1)))
    sets = rows.withColumn("month", F.explode(following))
    return sets.where(F.col("ts") >= F.col("month") - F.make_ym_interval(F.lit(0), F.lit(months))).withColumn("month", F.to_date("month"))


def _models(spark: SparkSession, sets: DataFrame, months: DataFrame, n_trees: int, samples: int, seed: int) -> dict:
    """By month: the scaler, the node arrays and the sample size of its model."""
    scalers = {}
    for row in months.collect():
        scales = [row[f"s_{f}"] or 1.0 for f in FEATURES]
        scalers[row["month"]] = Scaler(tuple(FEATURES), tuple(row[f"m_{f}"] for f in FEATURES), tuple(scales))
    # As for a single forest, but each month draws its own samples.
    share = F.least(F.lit(1.0), F.lit(samples + 8 * samples**0.5 + 8) / F.col("train_rows"))
    limit = (F.lit(-(2.0**63)) + share * F.lit(2.0**64 - 4096)).cast("long")
    trees = F.sequence(F.lit(0), F.lit(n_trees - 1))
    drawn = F.transform(trees, lambda t: F.struct(t.alias("tree_id"), F.xxhash64(F.lit(seed), t, "ticker", "ts").alias("_r")))
    scaled = F.array(*[(F.col(f).cast("double") - F.col(f"m_{f}")) / F.when(F.col(f"s_{f}") == 0, 1.0).otherwise(F.col(f"s_{f}")) for f in FEATURES])
    rows = sets.join(F.broadcast(months), "month")
    rows = rows.select("month", scaled.alias("x"), F.xxhash64(F.lit(seed + 1), "ticker", "ts").alias("_k"), F.explode(F.filter(drawn, lambda d: d["_r"] <= limit)).alias("_d"))
    grow = FO.tree_grower(seed, samples, FO.depth_limit(samples))

    def grow_for_month(key, candidates: pd.DataFrame) -> pd.DataFrame:
        return grow(candidates).assign(month=key[0])

    groups = rows.select("month", "_d.tree_id", "x", "_d._r", "_k").groupBy("month", "tree_id")
    nodes = groups.applyInPandas(grow_for_month, f"{FO.NODE_SCHEMA}, month date").toArrow().to_pandas()
    models = {}
    for month, found in nodes.groupby("month"):
        model = FO.ForestModel(scalers[month], found, n_trees, samples, seed)
        models[month] = model.scaler, model.arrays(), samples
    return models


def _score(spark: SparkSession, models: dict):
    shared = spark.sparkContext.broadcast(models)

    @pandas_udf("double")
    def monthly_score(month: pd.Series, *features: pd.Series) -> pd.Series:
        values = np.column_stack([f.to_numpy(dtype=np.float64, na_value=np.nan) for f in features])
        scores = np.full(len(month), np.nan)
        for each, at in month.groupby(month).indices.items():
            scaler, arrays, samples = shared.value[each]
            model = FO.ForestModel(scaler, pd.DataFrame(), arrays[0].shape[0], samples, 0)
            scores[at] = FO.score_matrix(values[at], model, arrays)
        return pd.Series(scores)

    return monthly_score("month", *[F.col(f).cast("double") for f in FEATURES])


def monthly_cutoffs(scores: DataFrame, contamination: float = FO.DEFAULT_CONTAMINATION, least_rows: int = FO.DEFAULT_SAMPLES) -> DataFrame:
    """``month`` and ``cutoff``: the interpolated quantile of each month's scores.

    A sketch brackets the two scores around it, and only those between are sorted.
    """
    margin = 2 / FO.SKETCH_ACCURACY + 2 / least_rows
    ends = F.percentile_approx("anomaly_score", [max(0.0, contamination - margin), contamination + margin], FO.SKETCH_ACCURACY)
    bracket = scores.groupBy("month").agg(ends.alias("ends"), ((F.count("*") - 1) * F.lit(contamination)).alias("place"))
    near = scores.join(F.broadcast(bracket), "month").groupBy("month", "place").agg(
        F.count_if(F.col("anomaly_score") < F.col("ends")[0]).alias("below"),
        F.array_sort(F.collect_list(F.when(F.col("anomaly_score").between(F.col("ends")[0], F.col("ends")[1]), F.col("anomaly_score")))).alias("near"),
    )
    whole = F.floor("place")
    before, after = (F.get("near", (at - F.col("below")).cast("int")) for at in (whole, F.ceil("place")))
    return near.select("month", (before + (after - before) * (F.col("place") - whole)).alias("cutoff"))


def backtest(rows: DataFrame, n_trees: int = FO.DEFAULT_TREES, samples: int = FO.DEFAULT_SAMPLES, seed: int = FO.DEFAULT_SEED) -> DataFrame:
    """Scores of complete feature rows by the model of their month; months with too few training rows are left out."""
    spark = rows.sparkSession
    sets = training_sets(rows)
    figures = [F.avg(f).alias(f"m_{f}") for f in FEATURES] + [F.stddev_pop(f).alias(f"s_{f}") for f in FEATURES]
    months = sets.groupBy("month").agg(F.count("*").alias("train_rows"), *figures).where(F.col("train_rows") >= samples)
    stored = run_folder(spark, "backtest", "months")
    tested = rows.select(F.to_date(F.date_trunc("month", "ts")).alias("month")).distinct()
    months.join(tested, "month", "left_semi").write.parquet(stored)
    months = spark.read.schema(months.schema).parquet(stored)
    score = _score(spark, _models(spark, sets, months, n_trees, samples, seed))
    kept = F.broadcast(months.select("month", "train_rows"))
    cutoffs = monthly_cutoffs(sets.join(kept, "month").select("month", score.alias("anomaly_score")), least_rows=samples)
    own = rows.withColumn("month", F.to_date(F.date_trunc("month", "ts"))).join(kept, "month").withColumn("anomaly_score", score)
    return own.join(F.broadcast(cutoffs), "month").withColumn("is_anomaly", F.col("anomaly_score") < F.col("cutoff")).select(*BACKTEST_COLUMNS)


def walk_forward_backtest(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Score each month of daily bars with a model fitted on the two years before it.

    A summary of each month (training rows, scored rows, flagged share) is written
    as a table, which a rerun over the same tables replaces.
    """
    prepare_session(spark)
    bars = B.latest_version(watched_bars(spark, tables_dir, "1d"), by_series=True, values=["close", "volume"])
    rows = FE.features_strict(B.prices_nan_to_null(bars, ["close"])).select("ticker", "ts", *FEATURES)
    stored = run_folder(spark, "backtest", "rows")
    rows.write.parquet(stored)
    scored = backtest(spark.read.schema(rows.schema).parquet(stored))
    result = run_folder(spark, "backtest", "scored")
    scored.write.parquet(result)
    scored = spark.read.schema(scored.schema).parquet(result)
    summary = scored.groupBy("month").agg(
        F.first("train_rows").alias("train_rows"), F.count("*").alias("scored_rows"), F.avg(F.col("is_anomaly").cast("double")).alias("flagged_share")
    )
    path = output or os.path.join(job_folder(spark, "backtest", input_version(spark, tables_dir, "bars", "instruments")), "summary")
    summary.coalesce(1).write.mode("overwrite").parquet(path)
    return scored
