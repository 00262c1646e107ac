"""Pack tokenised documents into training sequences by bounded-space online best fit.

Every document becomes its token ids and an end token. Only a document longer
than a sequence is cut, into full sequences and a rest. Pieces are placed as
they arrive: each goes into the open sequence that it fills most closely. A
fixed number of sequences is open at a time; when one too many is open, the
fullest closes.

Pieces are dealt out by a hash of their document and number, so no source or
group of copies gathers in one task, and each task packs in one pass over its
pieces with memory for the open sequences alone.

Null and empty texts become a piece that holds the end token alone. Repeated
rows are packed each for itself. An empty table gives no pieces. Columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import prepare_session
from barwatch.llm.tables import read_table
from barwatch.llm.word_tokens import word_tokens

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 1024
END_TOKEN = 1
VOCABULARY = "word_bpe_49k.json"

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class OpenBins:
    """Open bins in a bitset keyed by free space: bit f is set while a bin with f free places is open."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self._by_free: dict[int, list[int]] = defaultdict(list)
        self._mask = 0
        self._open = 0
        self._made = 0

    def _take(self, free: int) -> int:
        bins = self._by_free[free]
        found = bins.pop()
        if not bins:
            self._mask ^= 1 << free
        self._open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """The bin for a piece and the piece's offset in it."""
        fitting = self._mask >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            chosen = self._take(free)
        else:
            free, chosen = self.capacity, self._made
            self._made += 1
        left = free - length
        if left:
            self._by_free[left].append(chosen)
            self._mask |= 1 << left
            self._open += 1
            if self._open > self.limit:
                self._take((self._mask & -self._mask).bit_length() - 1)
        return chosen, self.capacity - free


def _cut_pieces(vocabulary: str, capacity: int, with_ids: bool):
    end = END_TOKEN.to_bytes(4, "little")

    def run(batches):
        encode = word_tokens(vocabulary).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else ())))
            if rows:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names[: len(columns)])

    return run


def _place_pieces(capacity: int, open_sequences: int):
    def run(batches):
        bins = OpenBins(capacity, open_sequences)
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = np.array([bins.place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1])],
                [*batch.schema.names, "sequence_id", "offset"],
            )

    return run


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    capacity: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece with its place: ``sequence_id`` and the gapless ``offset`` in that sequence.

    ``with_ids`` adds the piece's ids as little-endian unsigned 32-bit binary;
    joined by offset, the pieces of a sequence are the training example.
    """
    prepare_session(docs.sparkSession)
    schema = _PIECES + (", ids binary" if with_ids else "")
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _cut_pieces(vocabulary, capacity, with_ids), schema
    )
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    dealt = pieces.repartition(order).sortWithinPartitions(order, "doc_id", "piece", "ids_crc32", "length")
    return dealt.mapInArrow(_place_pieces(capacity, open_sequences), f"{schema}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document of the corpus in sequences of at most 4096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(folder, VOCABULARY))
