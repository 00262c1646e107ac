"""Reports on the model's verdicts: by lookback period, by feature, and against the data it was fitted on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.models.forest import ForestModel, score_vectors_column
from barwatch.operators import bars as B
from barwatch.operators import features as FE
from barwatch.plans.model_jobs import fit_model, headline_figures, lenient_features, score_features, scored_interval, training_rows
from barwatch.plans.request_jobs import request_instances
from barwatch.schemas import FEATURES
from barwatch.sources.tables import load_table

SNAPSHOT_PERIODS = ("1mo", "3mo", "6mo", "1y", "2y")


def kpi_snapshot_all_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's headline figures of every ticker for each lookback period at once.

    Features start afresh in each period, so a bar's verdict can depend on the
    period shown. The bars are read once and copied into each period that has them.
    """
    model = fit_model(spark, tables_dir).model
    bars = load_table(spark, tables_dir, "bars")
    as_of = B.latest_ts(bars, "1d")
    longest = B.lookback_filter(bars.where(F.col("interval") == "1d"), SNAPSHOT_PERIODS[-1], as_of)
    current = B.prices_nan_to_null(B.latest_version(longest, values=["close", "volume"]), ["close"])
    periods = F.array_compact(F.array(*[F.when(F.col("ts") > B.period_start(as_of, p), F.lit(p)) for p in SNAPSHOT_PERIODS]))
    features = FE.features_lenient(current.withColumn("period", F.explode(periods)), ("period", "ticker"))
    return headline_figures(score_features(spark, features, model, "1d"), ["period", "ticker"], with_bars=True)


def explain_scores(spark: SparkSession, scored: DataFrame, model: ForestModel) -> DataFrame:
    """Five rows per scored bar: what the score gains when one feature is set to its training mean.

    All of a bar's vectors are scored inside its row, so nothing is shuffled.
    """
    means = dict(zip(model.scaler.features, model.scaler.means))
    changed = [F.array(*[F.lit(means[g]) if g == f else F.col(g).cast("double") for g in FEATURES]) for f in FEATURES]
    rows = scored.withColumn("changed", score_vectors_column(spark, model, F.array(*changed)))
    effects = [
        F.struct(
            (F.col("anomaly_score") - F.col("changed")[i]).alias("order"),
            F.lit(i).alias("position"),
            F.lit(f).alias("feature"),
            F.col(f).cast("double").alias("value"),
            (F.col("changed")[i] - F.col("anomaly_score")).alias("effect"),
        )
        for i, f in enumerate(FEATURES)
    ]
    ranked = rows.select("ticker", "ts", "anomaly_score", F.posexplode(F.array_sort(F.array(*effects))).alias("at", "e"))
    return ranked.select("ticker", "ts", "e.feature", "e.value", "anomaly_score", "e.effect", (F.col("at") + 1).alias("rank"))


def anomaly_explanations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each feature contributed to the score of every flagged daily bar."""
    model = fit_model(spark, tables_dir).model
    return explain_scores(spark, scored_interval(spark, tables_dir, "1d").where("is_anomaly"), model)


def _long(rows: DataFrame, source: str, value_of) -> DataFrame:
    """One row per feature and finite value."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), value_of(i, f).cast("double").alias("value")) for i, f in enumerate(FEATURES)])
    values = rows.select(F.lit(source).alias("source"), F.inline(pairs))
    return values.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") < float("inf")))


def distribution_distances(values: DataFrame, base: str, sources: list[str]) -> DataFrame:
    """Per source and feature, value counts, the source's mean, and its distance from the ``base`` distribution.

    ``values`` has ``source``, ``feature`` and ``value``. The distance is the
    largest difference between the two cumulative shares. Values are counted
    first, then put in ranges that are summed up separately, each from the total
    of those before it, so no task holds a whole feature.
    """
    all_sources = [base, *sources]
    columns = [f"n_{s}" for s in all_sources]
    counts = values.groupBy("feature", "value").agg(*[F.count_if(F.col("source") == s).alias(f"n_{s}") for s in all_sources])
    # Where a range begins depends on a sample, so ranges are fixed before they are used twice.
    ranged = counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()).checkpoint()
    sums = [F.sum(c).alias(c) for c in columns]
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("feature", "range").agg(*sums)
    starts = starts.select("feature", "range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in columns])
    totals = ranged.groupBy("feature").agg(
        *[F.sum(c).alias(f"all_{c}") for c in columns], *[F.sum(F.col("value") * F.col(f"n_{s}")).alias(f"sum_{s}") for s in sources]
    )
    up_to = Window.partitionBy("feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.join(starts, ["feature", "range"]).join(totals, "feature")

    def share(source: str) -> Column:
        c = f"n_{source}"
        return F.try_divide(F.col(f"before_{c}") + F.sum(c).over(up_to), F.col(f"all_{c}"))

    apart = summed.select("feature", *[F.abs(share(s) - share(base)).alias(f"apart_{s}") for s in sources])
    apart = apart.groupBy("feature").agg(*[F.max(f"apart_{s}").alias(f"apart_{s}") for s in sources]).join(totals, "feature")
    each = [
        apart.select(
            F.lit(s).alias("source"),
            "feature",
            F.col(f"all_n_{base}").alias("base_values"),
            F.col(f"all_n_{s}").alias("source_values"),
            F.try_divide(f"sum_{s}", f"all_n_{s}").alias("source_mean"),
            F.col(f"apart_{s}").alias("distance"),
        )
        for s in sources
    ]
    return reduce(DataFrame.unionByName, each)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the features of hourly bars and of requests lie from those the model was fitted on."""
    scaler = fit_model(spark, tables_dir).model.scaler
    by_name = lambda i, f: F.col(f)
    values = (
        _long(training_rows(spark, tables_dir), "training", by_name)
        .union(_long(lenient_features(spark, tables_dir, "1h"), "hourly", by_name))
        .union(_long(request_instances(spark, tables_dir), "requests", lambda i, f: F.get("features", F.lit(i))))
    )
    found = distribution_distances(values, "training", ["hourly", "requests"])
    fitted = scaler.to_frame(spark).select("feature", "mean", "scale")
    return found.join(F.broadcast(fitted), "feature").select(
        "source",
        "feature",
        F.col("base_values").alias("train_values"),
        "source_values",
        ((F.col("source_mean") - F.col("mean")) / F.col("scale")).alias("mean_shift"),
        "distance",
    )
