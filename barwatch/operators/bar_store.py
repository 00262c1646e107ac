"""A bar store that fetched batches are merged into.

The store is keyed by (ticker, interval, ts); of each key, the version with the
latest ``fetched_at`` counts. A merge adds the versions that the store does not
hold yet, in a folder for each date of fetching, and rewrites nothing. Readers
choose the current version of each bar. So batches may come in any grouping and
order, applying one again changes nothing, and a failed merge leaves the store
as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import stored_version
from barwatch.operators.bars import BAR_KEY, BAR_VALUES, latest_version
from barwatch.schemas import BARS

STORE_COLUMNS = [*BAR_KEY, *BAR_VALUES, "fetched_at"]


def _versions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(f"{BARS}, fetched_on date").parquet(store)


def merge_batch(spark: SparkSession, store: str, batch: DataFrame) -> None:
    """Merge fetched bars into the store."""
    rows = batch.select(*STORE_COLUMNS, F.to_date("fetched_at").alias("fetched_on"))
    if stored_version(spark, store):
        first, last = rows.agg(F.min("fetched_on"), F.max("fetched_on")).first()
        held = _versions(spark, store).where(F.col("fetched_on").between(first, last))
        rows = rows.join(held, [*BAR_KEY, "fetched_at"], "left_anti")
    rows.hint("rebalance", "fetched_on").write.mode("append").partitionBy("fetched_on").parquet(store)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The current version of every bar in the store."""
    return latest_version(_versions(spark, store)).select(*STORE_COLUMNS)
