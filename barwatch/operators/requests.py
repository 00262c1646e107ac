"""Scoring requests: validation, one row per vector, and assembled responses.

A request body is ``{"instances": [[close, rolling_avg_close, volatility,
pct_change, volume_zscore], ...]}``. Status follows the prediction service:
400 when there are no instances, 500 for anything malformed (one bad vector
fails its whole request), else 200 with one verdict per vector in input
order and two totals.

The response is built without a shuffle: each request's vectors are scored
inside its own row and the verdict array is derived with higher-order
functions, so the plan is a single map over the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.functions.json_text import parse_request
from barwatch.models.forest import ForestModel, score_vectors_column

RESPONSE_COLUMNS = ["request_id", "status", "error", "predictions", "total_instances", "anomalies_detected"]


def request_validate(requests: DataFrame) -> DataFrame:
    """Add ``status``, ``error`` and parsed ``instances`` to each request."""
    parsed = requests.withColumn("_p", parse_request(F.col("body")))
    return parsed.select(
        *[c for c in requests.columns if c != "body"],
        F.col("_p.status").alias("status"),
        F.col("_p.error").alias("error"),
        F.col("_p.instances").alias("instances"),
    )


def instances_explode(validated: DataFrame) -> DataFrame:
    """One row per feature vector of each valid request, with its 0-based position."""
    ok = validated.where(F.col("status") == 200)
    return ok.select("request_id", F.posexplode("instances").alias("instance", "features")).select(
        "request_id", F.col("instance").cast("int").alias("instance"), "features"
    )


def response_assemble(spark: SparkSession, validated: DataFrame, model: ForestModel) -> DataFrame:
    """Verdicts per vector, totals, or the error status of each request."""
    scored = validated.withColumn(
        "_scores", F.when(F.col("status") == 200, score_vectors_column(spark, model, F.col("instances")))
    )
    cutoff = F.lit(model.cutoff)

    def verdict(s, i):
        raw = F.when(s < cutoff, F.lit(-1)).otherwise(F.lit(1))
        return F.struct(
            i.cast("int").alias("instance"),
            F.when(raw == -1, F.lit("anomaly")).otherwise(F.lit("normal")).alias("prediction"),
            F.round(s, 4).alias("anomaly_score"),
            raw.cast("int").alias("raw_prediction"),
        )

    return scored.select(
        "request_id",
        F.col("status").cast("int").alias("status"),
        "error",
        F.transform("_scores", verdict).alias("predictions"),
        F.size("_scores").cast("bigint").alias("total_instances"),
        F.size(F.filter("_scores", lambda s: s < cutoff)).cast("bigint").alias("anomalies_detected"),
    ).withColumns(
        {
            "total_instances": F.when(F.col("status") == 200, F.col("total_instances")),
            "anomalies_detected": F.when(F.col("status") == 200, F.col("anomalies_detected")),
        }
    )
