"""The tick topic as a stream, from a message broker or from files that keep its messages.

Both give the columns ``topic``, ``partition``, ``offset``, ``ts``, ``key`` and
``value``, so every job takes either.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.schemas import TICK_LOG
from barwatch.sources.tables import stream_files

TOPIC_COLUMNS = ["topic", "partition", "offset", "ts", "key", "value"]


def topic_stream(
    spark: SparkSession,
    source: str | Mapping[str, str],
    starting: str | Mapping[int, int] = "earliest",
    max_files: int | None = None,
) -> DataFrame:
    """Messages of the topic from a position on.

    ``source`` is a Parquet path, or the broker's connector options with
    ``subscribe`` naming the topic. ``starting`` is ``earliest``, for a broker also
    ``latest``, or the next offset of each partition, as ``next_offsets`` gives it;
    partitions that it does not name are read from their start. A query that has a
    checkpoint goes on from there instead.
    """
    if isinstance(source, str):
        if starting == "latest":
            raise ValueError("files have no end to start from; pass next_offsets of what is there")
        messages = stream_files(spark, source, TICK_LOG, max_files).select(*TOPIC_COLUMNS)
        return messages if starting == "earliest" else messages.where(_from(starting))
    reader = spark.readStream.format("kafka").options(**source)
    return reader.option("startingOffsets", kafka_offsets(source["subscribe"], starting)).load().select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "key", "value"
    )


def kafka_offsets(topic: str, starting: str | Mapping[int, int]) -> str:
    """A starting position in the connector's own form."""
    return starting if isinstance(starting, str) else json.dumps({topic: {str(p): o for p, o in sorted(starting.items())}})


def _from(starting: Mapping[int, int]):
    passed = F.lit(False)
    for partition, offset in starting.items():
        passed = passed | ((F.col("partition") == partition) & (F.col("offset") < offset))
    return ~passed


def next_offsets(messages: DataFrame) -> dict[int, int]:
    """The offset that follows the last one of each partition."""
    return {r[0]: r[1] + 1 for r in messages.groupBy("partition").agg(F.max("offset")).collect()}


def write_batches(messages: DataFrame, path: str, order: str) -> None:
    """Write one file for each value of the column ``order``, dated so that a stream reads them in that order."""
    messages.repartition(order).write.partitionBy(order).parquet(path)
    jvm = messages.sparkSession.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    storage = root.getFileSystem(messages.sparkSession.sparkContext._jsc.hadoopConfiguration())
    folders = [f.getPath() for f in storage.listStatus(root) if f.isDirectory()]
    for place, folder in enumerate(sorted(folders, key=lambda f: int(f.getName().partition("=")[2]))):
        for file in storage.listStatus(folder):
            storage.setTimes(file.getPath(), 1_000_000_000_000 + 1000 * place, -1)
