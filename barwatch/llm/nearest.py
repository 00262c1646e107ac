"""Nearest vectors by Euclidean distance over randomly rotated one-bit codes.

The index holds one bit per dimension for every vector: the signs of the vector
after centring and a random rotation, packed into bytes. With two correction
scalars, the vector's length and how well its signs align with it, the bits give
an unbiased estimate of an inner product and a bound on the estimate's error.
A search works out estimates for all candidates and reads original vectors only
where the bound leaves room for a place among the nearest; those are ranked by
their exact distance.

Queries are taken in blocks of a fixed size. Each block is sent to all tasks,
and a task returns no more than the nearest of its own candidates.

Vectors that are null, all zero, or hold a null or non-finite component take no
part, nor do those whose length differs from that of the most common length.
Ties go to the smaller ``vec_id``. Copies of a vector are candidates like any
other. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwatch.config import prepare_session, run_folder
from barwatch.llm.tables import drawn, keep, read_table, repeats

NEAREST = 10
QUERY_BLOCK = 4096
#: The index is centred on the mean of this many vectors, chosen by a hash of their identifier.
CENTRE_SAMPLE = 4096
#: Standard errors allowed for in an estimate before a candidate is ruled out.
ERROR_BOUND = 3.0
SEED = 41
_PAIRS = 1 << 15


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows that can be compared, as ``vec_id`` and an array of doubles."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.select(F.col("vec_id").cast("long"), v.cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0)
    )
    lengths = sound.groupBy(F.size(v).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    return sound.filter(F.size(v) == (lengths[0]["n"] if lengths else 0))


def rotation(dimensions: int, seed: int = SEED) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance from the centre, and alignment of the signs with the vector."""
    moved = (vectors - centre) @ turn
    length = np.linalg.norm(moved, axis=1)
    align = np.abs(moved).sum(1) / (np.sqrt(moved.shape[1]) * np.where(length > 0, length, 1))
    return np.packbits(moved > 0, axis=1), length, np.where(length > 0, align, 1.0)


class Search:
    """The nearest candidates of a block of queries among those seen so far."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, turn: np.ndarray, nearest: int):
        self.ids, self.queries, self.k = query_ids, queries, nearest
        self.turned = ((queries - centre) @ turn).astype(np.float32)
        self.length = np.linalg.norm(self.turned, axis=1)
        self.q = np.zeros(0, np.int64)
        self.found = np.zeros(0, np.int64)
        self.distance = np.zeros(0)
        self.limit = np.full(len(query_ids), np.inf)

    def _exact(self, vectors: np.ndarray, rows: np.ndarray, q: np.ndarray) -> np.ndarray:
        parts = [
            np.sqrt(((vectors[rows[i : i + _PAIRS]] - self.queries[q[i : i + _PAIRS]]) ** 2).sum(1))
            for i in range(0, len(rows), _PAIRS)
        ]
        return np.concatenate(parts) if parts else np.zeros(0)

    def lower_bounds(self, codes: np.ndarray, length: np.ndarray, align: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated squared distances of candidates by queries, and how much lower they may be."""
        d = self.turned.shape[1]
        signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
        inner = (signs @ self.turned.T) * (length / (np.sqrt(d) * align))[:, None]
        spread = length * np.sqrt(np.maximum(0, 1 - align**2)) / align * ERROR_BOUND / np.sqrt(max(1, d - 1))
        squared = length[:, None] ** 2 + self.length**2 - 2 * inner
        return squared, 2 * spread[:, None] * self.length + 1e-4 * (1 + np.abs(squared))

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, length: np.ndarray, align: np.ndarray) -> None:
        squared, slack = self.lower_bounds(codes, length, align)
        other = ids[:, None] != self.ids
        squared[~other] = np.inf
        if len(ids) > self.k:
            # The exact distances of the most promising candidates bound the search from the start.
            best = np.argpartition(squared, self.k, axis=0)[: self.k]
            q = np.tile(np.arange(len(self.ids)), self.k)
            exact = self._exact(vectors, best.ravel(), q).reshape(self.k, -1)
            exact[~np.take_along_axis(other, best, 0)] = np.inf
            self.limit = np.minimum(self.limit, exact.max(0))
        near = (squared - slack <= (self.limit * (1 + 1e-9)) ** 2) & other
        rows, q = np.nonzero(near)
        self.q = np.concatenate([self.q, q])
        self.found = np.concatenate([self.found, ids[rows]])
        self.distance = np.concatenate([self.distance, self._exact(vectors, rows, q)])
        order = np.lexsort((self.found, self.distance, self.q))
        q = self.q[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.q, self.found, self.distance = self.q[order], self.found[order], self.distance[order]
        full = rank == self.k - 1
        self.limit[self.q[full]] = np.minimum(self.limit[self.q[full]], self.distance[full])


def _index(vectors: DataFrame, centre: np.ndarray, turn: np.ndarray) -> DataFrame:
    def run(batches):
        for batch in batches:
            if len(batch):
                codes, length, align = encode(np.stack(batch["embedding"]), centre, turn)
                yield batch.assign(code=[c.tobytes() for c in codes], length=length, align=align)

    return vectors.mapInPandas(run, "vec_id long, embedding array<double>, code binary, length double, align double")


def _search(shared, nearest: int):
    def run(batches):
        ids, queries, centre, turn = shared.value
        search = Search(ids, queries, centre, turn, nearest)
        for batch in batches:
            for at in range(0, len(batch), 2048):
                part = batch.iloc[at : at + 2048]
                codes = np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1)
                search.add(
                    part["vec_id"].to_numpy(), np.stack(part["embedding"]), codes, part["length"].to_numpy(), part["align"].to_numpy()
                )
        yield pd.DataFrame({"query_id": ids[search.q], "vec_id": search.found, "score": search.distance})

    return run


def nearest_vectors(vectors: DataFrame, is_query, nearest: int = NEAREST, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``nearest`` vectors of every row for which ``is_query`` holds, among all other rows."""
    spark = prepare_session(vectors.sparkSession)
    sound = usable_vectors(vectors)
    if repeats(sound, "vec_id"):
        sound = sound.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sample = drawn(sound.select(F.xxhash64("vec_id").alias("draw"), "embedding"), "draw", CENTRE_SAMPLE).toPandas()
    schema = "query_id long, vec_id long, score double"
    if sample.empty:
        found = spark.createDataFrame([], schema)
    else:
        centre = np.stack(sample["embedding"]).mean(0)
        turn = rotation(len(centre))
        index = keep(_index(sound, centre, turn), "vector-index")
        queries = index.filter(is_query).select("vec_id", "embedding")
        blocks = -(-queries.count() // query_block)
        path = run_folder(spark, "llm", "nearest")
        for block in range(blocks):
            rows = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
            if rows.empty:
                continue
            shared = spark.sparkContext.broadcast((rows["vec_id"].to_numpy(), np.stack(rows["embedding"]), centre, turn))
            index.mapInPandas(_search(shared, nearest), schema).write.mode("append").parquet(path)
            shared.unpersist()
        found = spark.read.schema(schema).parquet(path) if blocks else spark.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(F.col("rank") <= nearest)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all embeddings."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
