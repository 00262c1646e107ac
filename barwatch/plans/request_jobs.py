"""Request jobs: the prediction service's answers, computed as table or stream jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barwatch.config import prepare_session, run_folder
from barwatch.operators import requests as R
from barwatch.plans.model_jobs import load_saved_model
from barwatch.sources.tables import load_table, stream_table


def request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status (200, 400 or 500) and error text the service returns for each request."""
    prepare_session(spark)
    validated = R.request_validate(load_table(spark, tables_dir, "score_requests"))
    return validated.select("request_id", "status", "error")


def request_instances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feature vector of each valid request, with its position."""
    prepare_session(spark)
    return R.instances_explode(R.request_validate(load_table(spark, tables_dir, "score_requests")))


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every request: verdicts per vector and totals, or its error status."""
    model = load_saved_model(spark, tables_dir)
    validated = R.request_validate(load_table(spark, tables_dir, "score_requests"))
    return R.response_assemble(spark, validated, model).select(*R.RESPONSE_COLUMNS)


def start_request_stream(spark: SparkSession, requests_stream: DataFrame, model, output: str, checkpoint: str):
    """Answer requests as they arrive; each micro-batch appends its responses.

    The sink is a Parquet folder written through the file sink, whose commit
    log makes each micro-batch visible exactly once, so a restart from the
    checkpoint answers no request twice and skips none.
    """
    responses = R.response_assemble(spark, R.request_validate(requests_stream), model).select(*R.RESPONSE_COLUMNS)
    return (
        responses.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def stream_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request table as a stream and return everything the stream answered."""
    model = load_saved_model(spark, tables_dir)
    prepare_session(spark)
    base = run_folder(spark, "streams", "score_requests")
    output, checkpoint = os.path.join(base, "responses"), os.path.join(base, "checkpoint")
    query = start_request_stream(spark, stream_table(spark, tables_dir, "score_requests"), model, output, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(output).select(*R.RESPONSE_COLUMNS)
