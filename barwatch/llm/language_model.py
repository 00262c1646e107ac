"""Learn an n-gram language model from part of a corpus and score every text with it.

All n-grams count, however rare, so the model grows with the corpus and no machine
holds it whole. It is spread over parts by context; a context too frequent for one
part is spread further by the word that follows. Texts are handled in slices of
about two million words. A slice first learns how frequent its words are. Then it
sends each part the distinct n-grams of all lengths that belong there, with how often
they occur in its texts to learn from. The part adds the counts up, stores the n-grams
in tries, and answers every slice from them. Answers come in the order of the
questions, so they need no keys.

The probability of a word after a context is ``(n + prior * p) / (context + prior)``:
n and context count the n-gram and its context, p is the word's probability after the
context without its first word. The slice works it out from one word up. N-grams with a
word that was not learned cannot have been learned, and are worked out without asking.

A text is its lower-cased words and an end; null and empty texts are an end alone.
Repeated rows count and are scored each for themselves. Without a text to learn
from every word is new. An empty table gives no rows. Columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import prepare_session
from barwatch.llm.ngram_trie import Trie, quantise, restore
from barwatch.llm.tables import keep, read_table
from barwatch.llm.words import mix, word_slices

#: Words of the longest n-grams.
ORDER = 3
#: Occurrences that the shorter context's probability counts for.
PRIOR = 20.0
#: Words of text in a slice, and those whose n-grams one part holds.
SLICE_WORDS = PART_WORDS = 1 << 21
END = np.uint64(0x5DEECE66D1234567)

_SLICE = "slice long, n_tokens long, doc_ids array<long>, lengths binary, learns binary, words binary, tokens binary"
_QUESTIONS = "part long, slice long, columns array<binary>"
_ANSWERS = "slice long, on_words boolean, part long, n_tokens long, n_words long, columns array<binary>"
_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"
_BINARIES = pa.list_(pa.binary())
_compress, _decompress = zstandard.ZstdCompressor(level=1).compress, zstandard.ZstdDecompressor().decompress


def _pieces(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[bytes]:
    """Ranges of numbers, each byte by byte, so that the mostly empty upper bytes compress to nothing."""
    low, high = (int(values.min()), int(values.max())) if len(values) else (0, 0)
    width = 8 if low < 0 else max(1, -(-high.bit_length() // 8))
    values, planes = values.astype(np.int64, copy=False), np.empty((width, len(values)), np.uint8)
    for k, plane in enumerate(planes):
        np.right_shift(values, 8 * k, out=plane, casting="unsafe")
    return [bytes([width]) + _compress(planes[:, a:b].tobytes()) for a, b in zip(begin, end)]


def _pack(values: np.ndarray) -> bytes:
    return _pieces(values, [0], [len(values)])[0]


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(_decompress(memoryview(data)[1:]), np.uint8).reshape(data[0], -1)
    values = planes[0].astype(np.int64)
    for k, plane in enumerate(planes[1:], 1):
        values |= plane.astype(np.int64) << 8 * k
    return values


def _joined(rows: list[list[bytes]], n_columns: int) -> list[np.ndarray]:
    """Columns of packed numbers, those of all rows one after the other."""
    return [np.concatenate([np.zeros(0, np.int64), *(_unpack(row[i]) for row in rows)]) for i in range(n_columns)]


def _ordered(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of non-negative numbers in rising order, and the numbers in that order.

    Sorting numbers is several times as fast as sorting places by them. So the places are
    appended to the numbers, which lose their last bits if there is no room for them. In the
    rare case that this mixes up different numbers, the places are sorted after all.
    """
    room = np.uint64(len(key).bit_length())
    lost = np.uint64(max(0, int(key.max(initial=0)).bit_length() + int(room) - 64))
    both = key.astype(np.uint64)
    both >>= lost
    both <<= room
    both |= np.arange(len(key), dtype=np.uint64)
    both.sort()
    order = (both & np.uint64((1 << int(room)) - 1)).view(np.int64)
    if not lost:
        both >>= room
        return order, both
    del both
    rising = key[order]
    if (rising[1:] < rising[:-1]).any():
        order = np.argsort(key)
        rising = key[order]
    return order, rising


def _sorted(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one of each distinct value is, in rising order, and which of them each value is."""
    order, key = _ordered(key)
    new = np.ones(len(key), bool)
    np.not_equal(key[1:], key[:-1], out=new[1:])
    del key
    of = np.empty(len(order), np.int32)
    of[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return order[new], of


def _slices(batches):
    """Texts as numbers of words, with the hashes of the words in rising order."""
    held, size, made = [], 0, TaskContext.get().partitionId() << 32

    def row():
        hashes, lengths, doc_ids, learns = zip(*held)
        words = np.concatenate(hashes)
        one, tokens = _sorted(words)
        words = words[one]
        learns = pa.concat_arrays(learns).fill_null(False).to_numpy(zero_copy_only=False)
        packed = [_pack(c) for c in (np.concatenate(lengths), learns, np.diff(words.view(np.int64), prepend=0), tokens)]
        values = [made, len(tokens), pa.concat_arrays(doc_ids).to_pylist(), *packed]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
        names = ["slice", "n_tokens", "doc_ids", "lengths", "learns", "words", "tokens"]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    for batch in batches:
        for part in word_slices(batch["text"]):
            n = len(part.bounds) - 1
            held.append((np.insert(part.hashes, part.bounds[1:], END), np.diff(part.bounds) + 1, *(batch[c].slice(part.first, n) for c in ("doc_id", "learns"))))
            size += len(held[-1][0])
            if size >= SLICE_WORDS:
                yield row()
                held, size, made = [], 0, made + 1
    if held:
        yield row()


def _questions(slice_: int, asked: list[tuple[np.ndarray, list[np.ndarray]]]) -> pa.RecordBatch:
    """One row for each part, with the columns of all groups; ``part`` rises in each group, and so do the first columns in each part."""
    parts = np.unique(np.concatenate([part for part, _ in asked]))
    columns = []
    for part, (rising, *others) in asked:
        begin, end = np.searchsorted(part, parts), np.searchsorted(part, parts, "right")
        steps, first = np.diff(rising, prepend=0), begin[begin < end]
        steps[first] = rising[first]
        columns += [_pieces(c, begin, end) for c in (steps, *others)]
    rows = list(zip(*columns))
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array([slice_] * len(parts), pa.int64()), pa.array(rows, _BINARIES)], ["part", "slice", "columns"])


def _asked(rows: list[list[bytes]], first: int, n_columns: int) -> tuple[list[np.ndarray], np.ndarray]:
    """A group of columns, those of all rows one after the other, and where each row ends."""
    rising = [np.cumsum(_unpack(row[first])) for row in rows]
    return [np.concatenate(rising), *_joined([row[first + 1 :] for row in rows], n_columns - 1)], np.cumsum([len(r) for r in rising])


def _answers(table: pa.Table, columns: list[tuple[np.ndarray, np.ndarray]], on_words: bool = False, totals: tuple[int, int] = (0, 0)) -> pa.Table:
    """One row for each slice that asked, from columns and where its answers end in them; the first also carries the part's totals."""
    n = len(table)
    first = lambda total: pa.array([total] + [0] * (n - 1), pa.int64())
    rows = pa.array(list(zip(*(_pieces(c, np.append(0, ends[:-1]), ends) for c, ends in columns))), _BINARIES)
    arrays = [table["slice"], pa.array([on_words] * n), table["part"], *map(first, totals), rows]
    return pa.table(arrays, ["slice", "on_words", "part", "n_tokens", "n_words", "columns"])


def _word_questions(parts: int):
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words, tokens = np.cumsum(_unpack(row["words"])).view(np.uint64), _unpack(row["tokens"])
                learns = np.repeat(_unpack(row["learns"]), _unpack(row["lengths"]))
                counts = np.bincount(tokens, learns, len(words))
                part = ((words >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                yield _questions(row["slice"], [(part, [words.view(np.int64), counts])])

    return run


def _count_words(parts: int):
    """How often each word occurs, and a number for it that is the smaller the more frequent the word."""

    def run(table: pa.Table) -> pa.Table:
        (hashes, counts), ends = _asked(table["columns"].to_pylist(), 0, 2)
        one, of = _sorted(hashes.view(np.uint64))
        total = np.bincount(of, counts, len(one)).astype(np.int64)
        number = np.empty(len(one), np.int64)
        number[np.argsort(-total, kind="stable")] = np.arange(len(one)) * parts + table["part"][0].as_py()
        return _answers(table, [(total[of], ends), (number[of], ends)], True, (int(total.sum()), int((total > 0).sum())))

    return run


def _distinct(path: list[np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``_sorted`` gives, for n-grams: they are given by their steps, which are below ``size``."""
    key, span = path[0].astype(np.int64), size
    for step in path[1:]:
        # Keys this short leave room for their places.
        if span * size * len(key) >= 1 << 62:
            one, of = _sorted(key)
            key, span = of.astype(np.int64), len(one)
        key *= size
        key += step
        span *= size
    return _sorted(key)


def _count_ngrams(order: int):
    """Add up the n-grams of each length, keep those that were learned in a trie, and answer every question from it."""

    def run(table: pa.Table) -> pa.Table:
        rows, first, answers = table["columns"].to_pylist(), 0, []
        for length in range(2, order + 1):
            (*path, counts), ends = _asked(rows, first, length + 1)
            first += length + 1
            one, of = _distinct(path, 1 + max(int(step.max(initial=0)) for step in path))
            path, total = [step[one] for step in path], np.bincount(of, counts, len(one)).astype(np.int64)
            learned = total > 0
            trie = Trie.build([step[learned] for step in path], total[learned]).mapped()
            at = trie.find(path)
            answers.append((np.where(at >= 0, trie.counts[at], 0)[of] if learned.any() else np.zeros(len(of), np.int64), ends))
        return _answers(table, answers)

    return run


class _Ngrams(NamedTuple):
    """The n-grams of one length in a slice."""

    #: Where they end, and which of the distinct ones each is.
    ends: np.ndarray
    of: np.ndarray
    #: Of the distinct ones: where one of each ends, and which n-gram its context is.
    one: np.ndarray
    context: np.ndarray
    #: The distinct ones to ask for, and the part and the words of each, by part.
    ask: np.ndarray
    part: np.ndarray
    path: list[np.ndarray]


class _Slice:
    """A slice of texts with what it was told of its words, which are numbered in the order that the model has them in."""

    def __init__(self, texts: pa.Table, answers: pa.Table, model: dict):
        self.row, self.model = texts.to_pylist()[0], model
        answers = sorted(answers.to_pylist(), key=lambda a: a["part"])
        self.told = [a["columns"] for a in answers if not a["on_words"]]
        counts, numbers = _joined([a["columns"] for a in answers if a["on_words"]], 2)
        order = np.argsort(numbers)
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        self.counts, self.numbers, self.tokens = counts[order], numbers[order], rank[_unpack(self.row["tokens"])]
        # For each word: a hash for every place in a context, and over how many parts a context of such words is spread.
        number = self.numbers.astype(np.uint64) * np.uint64(model["order"])
        self.hashes = [mix(number + np.uint64(place)) for place in range(model["order"])]
        self.spread = 1 + 2 * self.counts // model["part_words"]
        self.lengths = _unpack(self.row["lengths"])
        self.begin = np.cumsum(self.lengths) - self.lengths
        # How many words of the text stand before each word, as far as it matters.
        self.before = np.full(len(self.tokens), model["order"], np.int8)
        for place in range(model["order"] - 1, -1, -1):
            self.before[self.begin[self.lengths > place] + place] = place

    def ngrams(self) -> Iterator[_Ngrams]:
        """Those of two words, then those of one more each time: an n-gram is its context and a word."""
        gram, learned = self.tokens, self.counts > 0
        for length in range(2, self.model["order"] + 1):
            ends = np.flatnonzero(self.before >= length - 1).astype(np.int32)
            one, of = _sorted(gram[ends - 1].astype(np.int64) * len(self.counts) + self.tokens[ends])
            one = ends[one]
            path = [self.tokens[one - back] for back in range(length - 1, -1, -1)]
            ask = np.flatnonzero(reduce(np.logical_and, [learned[step] for step in path]))
            path = [step[ask] for step in path]
            part = self._part(path)
            order = np.argsort(part, kind="stable")
            yield _Ngrams(ends, of, one, gram[one - 1], ask[order], part[order], [step[order] for step in path])
            gram = np.zeros(len(self.tokens), np.int32)
            gram[ends] = of

    def _part(self, path: list[np.ndarray]) -> np.ndarray:
        """By context, and by the last word too where the context alone might fill more than one part."""
        *before, word = path
        part = reduce(np.add, [hashes[step] for hashes, step in zip(self.hashes[1:], before)]) >> np.uint64(8)
        # A context is at most as frequent as the rarest of its words.
        spread = reduce(np.minimum, [self.spread[step] for step in before])
        wide = np.flatnonzero(spread > 1)
        part[wide] += self.hashes[0][word[wide]] % spread[wide].astype(np.uint64)
        parts = self.model["parts"]
        return (part % np.uint64(parts)).astype(np.min_scalar_type(parts))

    def questions(self) -> pa.RecordBatch:
        learns, asked = np.repeat(_unpack(self.row["learns"]), self.lengths), []
        for found in self.ngrams():
            counts = np.bincount(found.of, learns[found.ends], len(found.one))
            asked.append((found.part, [*(self.numbers[step] for step in found.path), counts[found.ask]]))
        return _questions(self.row["slice"], asked)

    def scores(self) -> tuple[np.ndarray, np.ndarray]:
        """The log probability of every text, by word counts alone and by the model."""
        order, prior = self.model["order"], self.model["prior"]
        score = np.log10((self.counts + 0.5) / (self.model["n_tokens"] + 0.5 * (self.model["n_words"] + 1)))[self.tokens]
        base = np.add.reduceat(score, self.begin)
        learned = self.counts
        for found, answers in zip(self.ngrams(), _joined(self.told, order - 1)):
            context, lower = learned[found.context], score[found.one]
            learned = np.zeros(len(found.one), np.int64)
            learned[found.ask] = answers
            known = learned > 0
            of_ngram = lower + np.log10(prior / (context + prior))
            smoothed = (learned[known] + prior * 10 ** restore(quantise(lower[known]))) / (context[known] + prior)
            of_ngram[known] = restore(quantise(np.log10(smoothed)))
            score[found.ends] = of_ngram[found.of]
        return base, np.add.reduceat(score, self.begin)


def _ngram_questions(model: dict):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_Slice(texts, answers, model).questions()])

    return run


def _scores(model: dict):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        done = _Slice(texts, answers, model)
        known = np.add.reduceat((done.counts > 0)[done.tokens], done.begin, dtype=np.int64)
        return pa.table([pa.array(done.row["doc_ids"], pa.int64()), *map(pa.array, (done.lengths, known, *done.scores()))], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_documents(docs: DataFrame, learns: Column, order: int = ORDER, prior: float = PRIOR, part_words: int = PART_WORDS) -> DataFrame:
    """Score all texts with a model of those for which ``learns`` is true.

    Returns ``doc_id``, token counts, the words that the model learned from, and the
    log10 probability of each text by word counts alone and by the model.
    """
    prepare_session(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), learns.cast("boolean").alias("learns"))
    slices = keep(rows.mapInArrow(_slices, _SLICE), "text-slices")
    parts = 1 + (slices.agg(F.sum("n_tokens")).first()[0] or 0) // part_words
    words = slices.mapInArrow(_word_questions(parts), _QUESTIONS).groupBy("part").applyInArrow(_count_words(parts), _ANSWERS)
    answers = keep(words, "word-answers")
    total = answers.agg(F.sum("n_tokens"), F.sum("n_words")).first()
    model = {"n_tokens": total[0] or 0, "n_words": total[1] or 0, "parts": parts, "part_words": part_words, "prior": prior, "order": order}
    texts = slices.drop("words").groupBy("slice")
    if order > 1:
        asked = texts.cogroup(answers.groupBy("slice")).applyInArrow(_ngram_questions(model), _QUESTIONS)
        answers = answers.unionByName(keep(asked.groupBy("part").applyInArrow(_count_ngrams(order), _ANSWERS), "ngram-answers"))
    scored = texts.cogroup(answers.groupBy("slice")).applyInArrow(_scores(model), _SCORES)
    return scored.withColumn("train_tokens", F.lit(model["n_tokens"]).cast("long"))


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that the model does not learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 1


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model trained on four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_documents(docs, ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
