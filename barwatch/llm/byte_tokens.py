"""Byte-level BPE as a transducer that is determinised while it runs.

The merges of a vocabulary fix, for every prefix of a text, which token ends
there: the one that may follow the token ending where it starts. So tokens can
be found in one pass over the bytes. After each byte the transducer only needs
the last token it is sure of and the bytes since then; that pair is its state.
A token is emitted as soon as every way of going on agrees on it, which is
after a lookahead no longer than the longest token. States and transitions are
worked out when first met and kept for later texts.

Decoding is a stream too: tokens give bytes, and an incremental UTF-8 decoder
holds back a character until its last byte has come.

A null text counts as empty and has no tokens. Repeated rows are encoded each
for itself, an empty table gives no rows, and columns other than ``doc_id`` and
``text`` are ignored. Texts are encoded whole.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import prepare_session
from barwatch.llm.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDE_SPACE = regex.compile(r" \s").search
MAX_STATES = 400_000
_NEVER = 1 << 40
MAX_REMEMBERED = 800_000


class _State:
    """What follows from the last sure token and the bytes since; ``next`` fills as bytes are met."""

    __slots__ = ("token", "pending", "ends", "begun", "next")

    def __init__(self, token: int, pending: bytes, ends: tuple, begun: bytes):
        self.token = token
        self.pending = pending
        #: For each pending position: the token ending there and the position where it starts.
        self.ends = ends
        #: The most bytes at the end with which a longer token may have begun.
        self.begun = begun
        self.next: dict[int, tuple[tuple[int, ...], _State]] = {}


class ByteTokens:
    """Encodes and decodes with the given tokens, a mapping from bytes to rank."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self._split = regex.compile(split).findall
        self._beginnings = {token[:i] for token in ranks for i in range(len(token))}
        self._endings: dict[bytes, tuple] = {}
        self._follows: dict[tuple[int, int], bool] = {}
        self._edges: dict[int, tuple[list, list]] = {}
        self._states: dict[tuple[int, bytes], _State] = {}
        self._restart()
        self._words: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def _restart(self) -> None:
        # States can lead back to themselves; without their transitions they are freed at once.
        for state in self._states.values():
            state.next.clear()
        self._states.clear()
        self._start = _State(-1, b"", (), b"")

    def merge(self, text: bytes, until: int = 1) -> list[bytes]:
        """Parts of a short byte string by the definition: merge the lowest-ranked pair until none is left."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > until:
            rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _growth(self, token: int) -> tuple[list, list]:
        """How the token's first and last part grow while it is merged: (bytes, rank of the merge that ends it)."""
        if token not in self._edges:
            text = self.bytes_of[token]
            if len(text) == 1:
                found = [(text, _NEVER)], [(text, _NEVER)]
            else:
                left, right = (self._growth(self.ranks[part]) for part in self.merge(text, 2))
                found = [*left[0][:-1], (left[0][-1][0], token), (text, _NEVER)], [*right[1][:-1], (right[1][-1][0], token), (text, _NEVER)]
            self._edges[token] = found
        return self._edges[token]

    def may_follow(self, first: int, second: int) -> bool:
        """Whether the two tokens stay as they are when their bytes meet.

        Merges happen in order of rank, so it is enough to look at the parts that
        touch at each time: they must not merge before one of them grows.
        """
        before, after = self._growth(first)[1], self._growth(second)[0]
        i = j = 0
        while True:
            (left, left_grows), (right, right_grows) = before[i], after[j]
            rank = self.ranks.get(left + right, _NEVER)
            if rank < left_grows and rank <= right_grows and rank != _NEVER:
                return False
            if left_grows == right_grows == _NEVER:
                return True
            if left_grows <= right_grows:
                i += 1
            else:
                j += 1

    def _ending(self, text: bytes) -> tuple[list[tuple[int, int]], list[int], bytes]:
        """Tokens at the end of ``text`` with their lengths, lengths with which a longer one may have begun, and the longest of these."""
        if len(self._endings) >= MAX_REMEMBERED:
            self._endings.clear()
        ends = [text[i:] for i in range(len(text) + 1)]
        begun = [end for end in ends if end in self._beginnings]
        found = self._endings[text] = [(self.ranks[e], len(e)) for e in ends if e in self.ranks], [len(e) for e in begun], begun[0]
        return found

    def _step(self, state: _State, byte: int) -> tuple[tuple[int, ...], _State]:
        ends, text = state.ends, state.begun + bytes((byte,))
        tokens, open_, begun = self._endings.get(text) or self._ending(text)
        n = len(ends) + 1
        for token, length in tokens:
            start = n - length
            last = ends[start - 1][0] if start else state.token
            fits = last < 0 or self._follows.get((last, token))
            if fits is None:
                if len(self._follows) >= MAX_REMEMBERED:
                    self._follows.clear()
                fits = self._follows[last, token] = self.may_follow(last, token)
            if fits:
                ends += ((token, start),)
                break
        else:
            raise ValueError("the vocabulary does not cover this byte")
        # Sure is the last boundary on the way to every position from which the text may go on.
        sure = n - open_[0]
        for length in open_ if sure else ():
            way = n - length
            while sure and way != sure:
                if way > sure:
                    way = ends[way - 1][1]
                else:
                    sure = ends[sure - 1][1]
        pending = state.pending + bytes((byte,))
        if not sure:
            key = state.token, pending
            after = self._states.get(key)
            if after is None:
                after = self._states[key] = _State(*key, ends, begun)
            return (), after
        emitted, at = [], sure
        while at:
            token, at = ends[at - 1]
            emitted.append(token)
        key = emitted[0], pending[sure:]
        after = self._states.get(key)
        if after is None:
            # Positions that the sure boundary has overtaken can no longer matter.
            rest = tuple([(token, start - sure) for token, start in ends[sure:]])
            after = self._states[key] = _State(*key, rest, begun)
        return tuple(emitted[::-1]), after

    def transduce(self, text: Iterable[int]) -> Iterator[int]:
        """Tokens of one split piece, given as bytes, each emitted as soon as it is sure."""
        state = self._start
        for byte in text:
            step = state.next.get(byte)
            if step is None:
                step = state.next[byte] = self._step(state, byte)
            if step[0]:
                yield from step[0]
            state = step[1]
        ends = state.ends
        rest, at = [], len(ends)
        while at > 0:
            token, at = ends[at - 1]
            rest.append(token)
        yield from reversed(rest)

    def _word(self, word: str) -> bytes:
        if len(self._states) > MAX_STATES:
            self._restart()
        if len(self._words) >= MAX_REMEMBERED:
            self._words.clear()
        ids = self._words[word] = array("i", self.transduce(word.encode())).tobytes()
        return ids

    def _pieces(self, text: str) -> bytes:
        """Packed ids of a text, one split piece after the other."""
        known, parts = self._words, []
        for word in self._split(text):
            ids = known.get(word)
            parts.append(self._word(word) if ids is None else ids)
        return b"".join(parts)

    def encode(self, text: str) -> array:
        """Token ids of a whole text."""
        ids = array("i")
        if _WIDE_SPACE(text):
            ids.frombytes(self._pieces(text))
            return ids
        # A single space always begins a piece, so the text can be looked up in larger chunks.
        first, *chunks = text.split(" ")
        known, parts = self._chunks, [self._pieces(first)]
        for chunk in chunks:
            packed = known.get(chunk)
            if packed is None:
                if len(known) >= MAX_REMEMBERED:
                    known.clear()
                packed = known[chunk] = self._pieces(" " + chunk)
            parts.append(packed)
        ids.frombytes(b"".join(parts))
        return ids

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Text as it becomes complete; bytes that are no UTF-8 give the replacement character."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for i in ids:
            if piece := decoder.decode(self.bytes_of[i]):
                yield piece
        if piece := decoder.decode(b"", True):
            yield piece

    def decode(self, ids: Iterable[int], block: int = 1 << 16) -> str:
        """The whole text of ``ids``, decoded in blocks of tokens."""
        ids, decoder = list(ids), codecs.getincrementaldecoder("utf-8")("replace")
        blocks = (b"".join(map(self.bytes_of.__getitem__, ids[i : i + block])) for i in range(0, len(ids), block))
        return "".join([decoder.decode(b) for b in blocks]) + decoder.decode(b"", True)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


@contextmanager
def _no_cycle_search():
    """Spare the interpreter its search for unused cycles: with many states it takes a fifth of the time and finds none."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


_loaded: dict[str, ByteTokens] = {}


def byte_tokens(path: str) -> ByteTokens:
    """The encoder of a rank file, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteTokens(read_ranks(path))
    return _loaded[path]


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each text."""

    prepare_session(docs.sparkSession)

    def run(batches):
        encode = byte_tokens(ranks_path).encode
        with _no_cycle_search():
            for batch in batches:
                ids = [encode(t.as_py() or "") for t in batch["text"]]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token count and checksums of each text's ids and of the text decoded from them."""

    prepare_session(docs.sparkSession)

    def run(batches):
        codec = byte_tokens(ranks_path)
        digits = {i: str(i) for i in codec.bytes_of}
        with _no_cycle_search():
            for batch in batches:
                counts, of_ids, of_text = [], [], []
                for text in batch["text"]:
                    ids = codec.encode(text.as_py() or "").tolist()
                    counts.append(len(ids))
                    of_ids.append(hashlib.sha256(" ".join(map(digits.__getitem__, ids)).encode()).hexdigest())
                    of_text.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
                columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document byte by byte pair and decode it again."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip_digests(read_table(spark, tables_dir, "documents"), os.path.join(folder, RANKS))
