"""Reading the input tables with their declared schemas.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Reads go through ``spark.read.schema(...)`` so that column pruning
and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from barwatch.config import stored_version
from barwatch.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def input_version(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A name for what the given tables hold, so that each input has outputs of its own."""
    found = [(table_path(tables_dir, name), stored_version(spark, table_path(tables_dir, name))) for name in names]
    return hashlib.sha256(repr(found).encode()).hexdigest()[:16]


def stream_files(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Read a Parquet dataset as a stream of its files.

    A folder is streamed as it is; a single file is picked out of its folder
    with a glob filter. New files arriving under the same name become new
    micro-batches, at most ``max_files`` per trigger when given.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stored = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if stored.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(stored).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one input table as a stream."""
    return stream_files(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name], max_files)
