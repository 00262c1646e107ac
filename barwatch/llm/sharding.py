"""Deal documents into shards that all have the corpus's mixture of sources.

Rows are shuffled within each source by a seeded hash and ranked. The rank
divided by the source's row count says how far through its source a row stands;
sorted by that fraction, the sources interleave in proportion, and equal cuts of
the order give every shard the same mixture and, up to one row, the same count.

No source is ranked in one task. Hashes fall into a fixed number of cells, whose
row counts give each cell the rank at which it starts, and rows are numbered
within their cell only. The fractions are turned into positions in the same way.

A null source counts as a source, a null text as an empty one, and repeated rows
each take a place. An empty table gives no rows. Columns other than ``doc_id``,
``text`` and ``source`` are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.llm.tables import keep, read_table

SHARDS = 8
SEED = 20_26
CELLS = 4096


def interleave(docs: DataFrame, shards: int = SHARDS, seed: int = SEED, cells: int = CELLS) -> DataFrame:
    """Each document's ``shard`` and its ``slot`` there, with the text's ``size`` and checksum but not the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        F.col("source").cast("string").alias("source"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    shuffled = F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size")
    rows = rows.withColumn("draw", shuffled).withColumn("cell", F.pmod("draw", F.lit(cells)).cast("int"))
    rows = keep(rows, "shard-rows")

    in_source = Window.partitionBy("source")
    sizes = rows.groupBy("source", "cell").agg(F.count("*").alias("n"))
    sizes = sizes.select(
        F.col("source").alias("of_source"),
        F.col("cell").alias("of_cell"),
        (F.sum("n").over(in_source.orderBy("cell")) - F.col("n")).alias("before"),
        F.sum("n").over(in_source).alias("in_source"),
    )
    ranked = rows.join(sizes, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("cell") == F.col("of_cell")))
    in_cell = Window.partitionBy("source", "cell").orderBy("draw", "doc_id", "text_crc32")
    part = (F.col("before") + F.row_number().over(in_cell) - 0.5) / F.col("in_source")
    ranked = ranked.select("doc_id", "size", "text_crc32", "draw", part.alias("part"))
    ranked = ranked.withColumn("cell", F.floor(F.col("part") * cells).cast("int"))
    ranked = keep(ranked, "shard-ranks")

    # One row per cell: small enough for a single window and a broadcast at any scale.
    starts = ranked.groupBy("cell").agg(F.count("*").alias("n"))
    starts = starts.select(
        "cell",
        (F.sum("n").over(Window.orderBy("cell")) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    order = Window.partitionBy("cell").orderBy("part", "draw", "doc_id", "text_crc32")
    placed = ranked.join(F.broadcast(starts), "cell").withColumn("at", F.col("before") + F.row_number().over(order) - 1)
    shard = F.expr(f"(at * {shards}) div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("at") - first).alias("slot")
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write the documents as one folder per shard, each in slot order.

    Shards are cut into files by ranges of slots, so none passes through one task.
    """
    placed = docs.join(assignment.select("doc_id", "shard", "slot"), "doc_id")
    ordered = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def proportional_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the corpus into eight shards whose row counts differ by one at most."""
    placed = interleave(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
