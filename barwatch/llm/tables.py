"""Input tables of the text jobs, and steps kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import prepare_session, run_folder

_REMOVE_SHUFFLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``tables_dir``, with the session settings that jobs rely on applied."""
    return prepare_session(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared folder and read it back.

    Later steps then read the stored rows instead of computing them again, also
    after the loss of an executor. What was shuffled for them is removed at once.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, "llm", name)
    before = spark.conf.get(_REMOVE_SHUFFLED, "false")
    spark.conf.set(_REMOVE_SHUFFLED, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_REMOVE_SHUFFLED, before)
    return spark.read.schema(df.schema).parquet(path)


def drawn(rows: DataFrame, draw: str, n: int) -> DataFrame:
    """The ``n`` rows with the lowest ``draw``, a 64-bit hash.

    Rows far above what that takes are left out where they are read, so all tasks
    together send little more than ``n`` rows to the driver.
    """
    share = min(1.0, (n + 8 * n**0.5 + 8) / max(rows.count(), 1))
    return rows.filter(F.col(draw) <= int(-(2**63) + share * (2**64 - 1025))).orderBy(*[draw, *[c for c in rows.columns if c != draw]]).limit(n)


def repeats(rows: DataFrame, key: str) -> bool:
    """Whether any two rows share a key, or one has none; only the keys are shuffled."""
    return not rows.groupBy(key).count().filter((F.col("count") > 1) | F.col(key).isNull()).isEmpty()
