"""Phrases whose words occur together more often than apart, mined per language.

*Tiles.* Words are numbered by how often they occur. The commonest ones span a
square of word pairs that is cut into tiles; a tile that a task fills well is
counted by direct address, as a dense array, and a thinly filled one as sorted
coordinates. Pairs with a rarer word are sorted coordinates too. Spark adds up the
counts of all tasks, so nothing is left out and no task holds the whole square.

*Recursion.* Pairs that are frequent enough become units of their own and are
numbered anew. Two that overlap in a word are a phrase of three words, counted in
the same way. A phrase cannot be more frequent than its parts, so only units that
reach the threshold are looked at: a bit table of fixed size tells most others
apart, and what it lets through by mistake is counted and dropped later.

Only the commonest units and the bit table are sent to all tasks; neither grows
with the corpus. Words are told apart by their text, pairs by 64-bit hashes.

A null or empty text has no words, a null language counts as ``und``, and repeated
rows count each time. An empty table gives no phrases; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import prepare_session
from barwatch.llm.bits import bit_table, listed
from barwatch.llm.tables import keep, read_table
from barwatch.llm.words import mix, range_hashes, row_slices, text_buffer

UNKNOWN_LANG = "und"
MIN_COUNT = 10
#: A phrase goes when a longer one that holds it has this percentage of its occurrences.
COVERED_PERCENT = 50
PHRASES_PER_LANG = 2000
SCORE_SCALE = 1_000_000

#: Units numbered by frequency, and the side of a tile of their pairs.
RANKED, TILE = 1 << 14, 1 << 10
#: Pairs that a task gathers before it counts them.
GATHERED = 1 << 20
_SLICE_BYTES = 1 << 20

_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _ENDS_PIECE.copy()
_BETWEEN[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LEFT, _RIGHT = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The unit that two neighbouring units form."""
    return mix(left * _LEFT + mix(right * _RIGHT))


class Units:
    """Words of some rows: ``hashes`` also tells languages apart, ``meets`` says which ones the next word follows in its piece."""

    def __init__(self, part: np.ndarray, rows: np.ndarray, langs: np.ndarray):
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~_BETWEEN[part]
        starts_here, ends_here = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        first, last = rows[:-1][rows[:-1] < rows[1:]], rows[1:][rows[:-1] < rows[1:]] - 1
        starts_here[first] = inside[1:-1][first]
        ends_here[last] = inside[1:-1][last]
        self.part, self.starts, self.ends = part, np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
        self.row = np.searchsorted(rows, self.starts, "right") - 1
        breaks = np.cumsum(_ENDS_PIECE[part])[self.starts]
        self.hashes = mix(range_hashes(part, self.starts, self.ends, True) ^ langs[self.row])
        self.meets = (self.row[1:] == self.row[:-1]) & (breaks[1:] == breaks[:-1])

    def texts(self, chosen: np.ndarray) -> list[str]:
        data = _LOWER[self.part].tobytes()
        return [data[a:b].decode() for a, b in zip(self.starts[chosen].tolist(), self.ends[chosen].tolist())]


def _lang_hash(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _units(batch: pa.RecordBatch) -> Iterator[tuple[Units, pa.Array]]:
    langs = batch["lang"].dictionary_encode()
    of_lang = np.array([_lang_hash(x) for x in langs.dictionary.to_pylist()], np.uint64)[langs.indices.to_numpy()]
    data, offsets = text_buffer(batch["text"])
    for first, last in row_slices(offsets, _SLICE_BYTES):
        if offsets[first] < offsets[last]:
            part = data[offsets[first] : offsets[last]]
            yield Units(part, offsets[first : last + 1] - offsets[first], of_lang[first:last]), batch["lang"][first:last]


def word_counts(texts: DataFrame) -> DataFrame:
    """``unit``, ``lang``, ``word`` and its number of occurrences ``n``."""

    def run(batches):
        for batch in batches:
            for words, langs in _units(batch):
                units, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                found = [pa.array(units.view(np.int64)), langs.take(pa.array(words.row[at])), pa.array(words.texts(at), pa.string()), pa.array(n)]
                yield pa.RecordBatch.from_arrays(found, ["unit", "lang", "word", "n"])

    counts = texts.mapInArrow(run, "unit long, lang string, word string, n long")
    return counts.groupBy("unit", "lang", "word").agg(F.sum("n").alias("n"))


class PairCounts:
    """Counts of pairs of units, gathered and counted in tiles.

    ``ranked`` holds the commonest units, most frequent first.
    """

    def __init__(self, ranked: np.ndarray, gathered: int = GATHERED):
        self._ranked, self._limit = ranked, gathered
        order = np.argsort(ranked)
        self._sorted, self._rank = ranked[order], order
        self._left, self._right, self._n = [], [], 0

    def add(self, left: np.ndarray, right: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._left.append(left)
        self._right.append(right)
        self._n += len(left)
        if self._n >= self._limit:
            yield from self.flush()

    def _ranks(self, units: np.ndarray) -> np.ndarray:
        if not len(self._sorted):
            return np.full(len(units), -1)
        at = np.minimum(np.searchsorted(self._sorted, units), len(self._sorted) - 1)
        return np.where(self._sorted[at] == units, self._rank[at], -1)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self._n:
            return
        left, right = np.concatenate(self._left), np.concatenate(self._right)
        self._left, self._right, self._n = [], [], 0
        i, j = self._ranks(left), self._ranks(right)
        common = (i >= 0) & (j >= 0)
        yield from self._tiles(i[common], j[common])
        left, right = left[~common], right[~common]
        if len(left):
            _, at, n = np.unique(joined(left, right), return_index=True, return_counts=True)
            yield _pair_rows(left[at], right[at], n)

    def _tiles(self, i: np.ndarray, j: np.ndarray) -> Iterator[pa.RecordBatch]:
        across = RANKED // TILE
        tile = (i // TILE) * across + j // TILE
        filled = np.bincount(tile, minlength=across * across)
        cells = (i % TILE) * TILE + j % TILE
        for k in np.flatnonzero(filled >= TILE * TILE // 16):
            n = np.bincount(cells[tile == k], minlength=TILE * TILE)
            cell = np.flatnonzero(n)
            yield _pair_rows(self._ranked[k // across * TILE + cell // TILE], self._ranked[k % across * TILE + cell % TILE], n[cell])
        thin = filled[tile] < TILE * TILE // 16
        if thin.any():
            code, n = np.unique(i[thin] * RANKED + j[thin], return_counts=True)
            yield _pair_rows(self._ranked[code // RANKED], self._ranked[code % RANKED], n)


def _pair_rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["left", "right", "n"])


def _commonest(units: DataFrame, most: int = RANKED) -> np.ndarray:
    """At most ``most`` units, most frequent first, found through a histogram so that tasks send no more than these."""
    step = F.floor(F.log2("n") * 16)
    size = dict(units.groupBy(step.alias("step")).count().collect())
    least, total = math.inf, 0
    for at in sorted(size, reverse=True):
        total += size[at]
        if total > most:
            break
        least = at
    if least == math.inf:
        return np.zeros(0, np.uint64)
    found = units.where(step >= F.lit(least)).select("unit", "n").toArrow().sort_by([("n", "descending"), ("unit", "ascending")])
    return found["unit"].to_numpy().view(np.uint64)


def pair_counts(texts: DataFrame, units: DataFrame, words: int) -> DataFrame:
    """Occurrences ``n`` of each two ``units`` of ``words`` words that stand side by side, or overlap in all but their outer words."""
    send = texts.sparkSession.sparkContext.broadcast
    table, ranked = send(bit_table(units.select("unit"))), send(_commonest(units))

    def run(batches):
        counts = PairCounts(ranked.value)
        for batch in batches:
            for found, _ in _units(batch):
                unit, meets = found.hashes, found.meets
                for _ in range(words - 1):
                    at = np.flatnonzero(meets)
                    unit, meets = joined(unit[at], unit[at + 1]), np.diff(at) == 1
                known = listed(table.value, unit)
                both = np.flatnonzero(meets & known[:-1] & known[1:])
                yield from counts.add(unit[both], unit[both + 1])
        yield from counts.flush()

    counts = texts.mapInArrow(run, "left long, right long, n long")
    return counts.groupBy("left", "right").agg(F.sum("n").alias("n"))


def _as_units(pairs: DataFrame) -> DataFrame:
    """Pairs with the ``unit`` that each one forms."""

    def run(batches):
        for batch in batches:
            left, right = (batch[c].to_numpy().view(np.uint64) for c in ("left", "right"))
            yield pa.RecordBatch.from_arrays([pa.array(joined(left, right).view(np.int64)), *batch.columns], ["unit", *batch.schema.names])

    return pairs.mapInArrow(run, "unit long, left long, right long, n long")


def _score(a: str, left: str, right: str) -> Column:
    """How often the parts occur together, squared, against how often each occurs; exact beyond 64 bits."""
    a, left, right = (f"cast({c} as decimal(38, 0))" for c in (a, left, right))
    return F.expr(f"cast({a} * {a} * {SCORE_SCALE} as decimal(38, 0)) div ({left} * {right})")


def mine_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, covered_percent: int = COVERED_PERCENT, top: int = PHRASES_PER_LANG
) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, with the counts behind their scores."""
    prepare_session(docs.sparkSession)
    texts = docs.select(F.col("text").cast("string"), F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"))
    all_words = keep(word_counts(texts), "phrase-words")
    frequent = F.col("n") >= min_count
    words = all_words.where(frequent)
    pairs = keep(_as_units(pair_counts(texts, words, 1).where(frequent)), "phrase-pairs")
    triples = keep(pair_counts(texts, pairs, 2).where(frequent), "phrase-triples")

    one, two, three = (words.select(F.col("unit").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("n").alias(f"n{i}"), "lang") for i in (1, 2, 3))
    two, three = two.drop("lang"), three.drop("lang")
    covered = triples.select(F.explode(F.array("left", "right")).alias("unit"), F.col("n").alias("longer"))
    covered = covered.groupBy("unit").agg(F.max("longer").alias("longer"))
    of_two = (
        pairs.join(covered, "unit", "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("n")))
        .select(F.col("left").alias("w1"), F.col("right").alias("w2"), F.col("n").alias("a"))
        .join(one, "w1").join(two, "w2")
        .select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.struct(_score("a", "n1", "n2").alias("score"), F.col("n1").alias("l"), F.col("n2").alias("r")).alias("cut"))
    )
    before = pairs.select(F.col("unit").alias("left"), F.col("left").alias("w1"), F.col("right").alias("w2"), F.col("n").alias("n12"))
    after = pairs.select(F.col("unit").alias("right"), F.col("right").alias("w3"), F.col("n").alias("n23"))
    cuts = [("n1", "n23"), ("n12", "n3")]
    early, late = (F.struct(_score("a", x, y).alias("score"), F.col(x).alias("l"), F.col(y).alias("r")) for x, y in cuts)
    of_three = (
        triples.withColumnRenamed("n", "a").join(before, "left").join(after, "right")
        .join(one, "w1").join(two, "w2").join(three, "w3")
        .select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", F.when(late["score"] < early["score"], late).otherwise(early).alias("cut"))
    )
    return _first(of_two.unionByName(of_three).select("lang", "phrase", "a", "cut.*"), all_words, top)


def _first(phrases: DataFrame, all_words: DataFrame, top: int) -> DataFrame:
    """The best phrases of each language; those that cannot be among them go before its rows meet in one task."""
    order = "score DESC, a DESC, phrase"
    part = phrases.withColumn("place", F.expr(f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase), 256) ORDER BY {order})"))
    ranked = part.where(F.col("place") <= top).withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang ORDER BY {order})"))
    sizes = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    found = ranked.where(F.col("rank") <= top).join(sizes, "lang")
    return found.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language in the documents table."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
