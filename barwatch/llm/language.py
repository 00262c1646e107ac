"""Languages of code-switched text by a linear-chain conditional random field.

Every word is labelled in its context. A word speaks for a language through its
character n-grams, those at its edges (affixes) among them, and through its own
entry in the lexicon; learned transitions say how readily text changes language.
Forward-backward gives each word's probabilities, and a document's language is
the one that holds most of its words.

The field is trained on spans of labelled documents, a few of which are spliced
into one sequence so that transitions see changes of language as well as runs.
Training reads a bounded sample of ``TRAINING_ROWS`` documents and up to
``TRAINING_CHARS`` characters of each; prediction reads whole texts.

A text that is null or has no letter is ``und`` with score 0, as is every text
when there is nothing to learn from. Rows without a language or identifier are
not learned from but are predicted. Repeated rows are predicted each for itself,
an empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwatch.config import prepare_session
from barwatch.llm.tables import drawn, read_table
from barwatch.llm.words import row_slices, text_buffer
from barwatch.llm.worker_tools import kept_tool

TRAINING_ROWS = 3000
TRAINING_CHARS = 1500
UNDETERMINED = "und"
#: A document has a language when that language holds at least this share of its words.
MIN_SHARE = 0.5

_FEATURES = 1 << 17
_NGRAMS = (2, 3, 4)
_MAX_WORDS = 300_000
_BLOCK_WORDS = 1 << 18
#: Text that is labelled together.
_SLICE_BYTES = 4 << 20
_words_of = re.compile(r"[^\W\d_]+").findall


class Field(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of each word, one after the other, and where each word's features begin."""
    flat = np.frombuffer("".join([f"^{w}$" for w in words]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = np.concatenate([[0], np.cumsum(size)])
    owner = np.repeat(np.arange(len(words)), size)
    owners, hashes = [], []
    value = flat * np.uint64(0x9E3779B97F4A7C15)
    for width in range(2, max(_NGRAMS) + 1):
        value = (value[:-1] ^ (value[:-1] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + flat[width - 1 :]
        if width in _NGRAMS:
            inside = owner[: len(value)] == owner[width - 1 :]
            owners.append(owner[: len(value)][inside])
            hashes.append(value[inside])
    # The lexicon entry: a sum over the word that depends on the place of each letter.
    place = (np.arange(len(flat)) - starts[owner]).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    entry = np.add.reduceat((flat + np.uint64(77)) * (flat + np.uint64(13)) * (place * np.uint64(0x94D049BB133111EB)), starts[:-1])
    owners.append(np.arange(len(words)))
    hashes.append(entry)
    owners, hashes = np.concatenate(owners), np.concatenate(hashes)
    order = np.argsort(owners, kind="stable")
    hashes = hashes[order] * np.uint64(0xD6E8FEB86659FD93)
    return (hashes >> np.uint64(47)).astype(np.int64), np.searchsorted(owners[order], np.arange(len(words)))


def emissions(weights: np.ndarray, words: list[str], block: int = 20_000) -> np.ndarray:
    """How strongly each word speaks for each language."""
    found = [np.zeros((0, weights.shape[1]), np.float32)]
    for at in range(0, len(words), block):
        features, starts = word_features(words[at : at + block])
        found.append(np.add.reduceat(weights[features], starts, axis=0))
    return np.concatenate(found)


def marginals(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, with_pairs: bool = False):
    """Forward-backward over many sequences at once.

    ``scores`` holds the words of all sequences one after the other, longest
    sequence first. Returns each word's language probabilities and, on request,
    the expected number of each transition.
    """
    starts = np.cumsum(lengths) - lengths
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    local = np.exp(scores - scores.max(1, keepdims=True))
    move = np.exp(transitions - transitions.max()).astype(np.float32)
    forward = np.empty_like(local)
    state = None
    for t in range(steps):
        at = starts[: active[t]] + t
        state = local[at] if state is None else (state[: active[t]] @ move) * local[at]
        state /= state.sum(1, keepdims=True)
        forward[at] = state
    result, pairs = np.empty_like(local), np.zeros_like(move)
    behind = np.ones((len(lengths), local.shape[1]), np.float32)
    for t in range(steps - 1, -1, -1):
        at = starts[: active[t]] + t
        both = forward[at] * behind[: active[t]]
        result[at] = both / both.sum(1, keepdims=True)
        ahead = local[at] * behind[: active[t]]
        if t:
            if with_pairs:
                joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
                pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            ahead = ahead @ move.T
            behind[: active[t]] = ahead / ahead.sum(1, keepdims=True)
    return (result, pairs) if with_pairs else result


def fit(texts: list[str], labels: list[str], rounds: int = 6, splice: int = 3, batch: int = 48, seed: int = 5) -> Field:
    """Train the field on labelled spans by stochastic gradient ascent on the conditional likelihood."""
    languages = sorted(set(labels))
    spans = [(_words_of(text.lower()), languages.index(label)) for text, label in zip(texts, labels)]
    spans = [s for s in spans if s[0]]
    known = {w: i for i, w in enumerate(dict.fromkeys(w for words, _ in spans for w in words))}
    k, rng = len(languages), np.random.default_rng(seed)
    weights, transitions = np.zeros((_FEATURES, k), np.float32), np.zeros((k, k), np.float32)
    if not spans:
        return Field([], weights, transitions)
    features, starts = word_features(list(known))
    sizes = np.diff(np.append(starts, len(features)))
    coded = [(np.array([known[w] for w in words]), label) for words, label in spans]
    squares, squares_t = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    for _ in range(rounds):
        order = rng.permutation(len(coded))
        joined = [order[i : i + splice] for i in range(0, len(order), splice)]
        for at in range(0, len(joined), batch):
            group = [[coded[i] for i in seq] for seq in joined[at : at + batch]]
            group.sort(key=lambda seq: -sum(len(w) for w, _ in seq))
            lengths = np.array([sum(len(w) for w, _ in seq) for seq in group])
            words = np.concatenate([w for seq in group for w, _ in seq])
            gold = np.concatenate([np.full(len(w), label) for seq in group for w, label in seq])
            types, place = np.unique(words, return_inverse=True)
            # Features of the words in this batch, gathered from those of all words.
            size = sizes[types]
            own = np.repeat(np.arange(len(types)), size)
            first = np.cumsum(size) - size
            used = features[np.arange(size.sum()) - first[own] + starts[types][own]]
            scores = np.add.reduceat(weights[used], first, axis=0)[place]
            expected, pairs = marginals(scores, lengths, transitions, with_pairs=True)
            missing = -expected
            missing[np.arange(len(gold)), gold] += 1
            by_type = np.stack([np.bincount(place, missing[:, j], len(types)) for j in range(k)], 1)
            slots, back = np.unique(used, return_inverse=True)
            step = np.stack([np.bincount(back, by_type[own, j], len(slots)) for j in range(k)], 1) / len(gold)
            squares[slots] += step**2
            weights[slots] += 0.2 * step / np.sqrt(squares[slots])
            inner = np.ones(len(gold), bool)
            inner[np.cumsum(lengths) - lengths] = False
            to = np.flatnonzero(inner)
            seen = np.bincount(gold[to - 1] * k + gold[to], minlength=k * k).reshape(k, k)
            step = (seen - pairs) / len(gold)
            squares_t += step**2
            transitions += 0.2 * step / np.sqrt(squares_t)
    return Field(languages, weights, transitions)


class Labeller:
    """Language shares of whole texts; words met before keep their emissions."""

    def __init__(self, field: Field):
        self.field = field
        self._known: dict[str, int] = {}
        self._scores = np.zeros((0, len(field.languages)), np.float32)

    def _codes(self, texts: list[str | None]) -> list[np.ndarray]:
        known = self._known
        if len(known) > _MAX_WORDS:
            known.clear()
            self._scores = self._scores[:0]
        coded = []
        for text in texts:
            words = _words_of(text.lower()) if text else []
            coded.append(np.array([known.setdefault(w, len(known)) for w in words], np.int32))
        new = list(known)[len(self._scores) :]
        if new:
            self._scores = np.concatenate([self._scores, emissions(self.field.weights, new)])
        return coded

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """For each text, the expected share of its words in each language; zeros without words."""
        total = np.zeros((len(texts), len(self.field.languages)))
        if not self.field.languages:
            return total
        coded = self._codes(texts)
        lengths = np.array([len(c) for c in coded], np.int64)
        order = np.argsort(-lengths, kind="stable")
        order = order[: np.count_nonzero(lengths)]
        while len(order):
            n = max(1, int(np.searchsorted(np.cumsum(lengths[order]), _BLOCK_WORDS)))
            part, order = order[:n], order[n:]
            scores = self._scores[np.concatenate([coded[i] for i in part])]
            of_words = marginals(scores, lengths[part], self.field.transitions)
            total[part] = np.add.reduceat(of_words, np.cumsum(lengths[part]) - lengths[part], axis=0) / lengths[part][:, None]
        return total


def held_out(doc_id: Column, remainder: int = 0) -> Column:
    """The fifth of documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == remainder


def train(docs: DataFrame, learn_from: Column, rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> Field:
    """Fit the field on up to ``rows`` labelled documents, a span of up to ``chars`` characters of each."""
    text = F.col("text").cast("string")
    draw = F.xxhash64("doc_id", F.lit("span"))
    start = F.pmod(draw, F.greatest(F.length(text) - chars, F.lit(0)) + 1) + 1
    labelled = docs.filter(learn_from & F.col("lang").isNotNull() & text.isNotNull())
    sample = labelled.select(
        text.substr(start.cast("int"), F.lit(chars)).alias("span"), F.col("lang").cast("string").alias("lang"), draw.alias("draw")
    )
    sample = drawn(sample, "draw", rows).toPandas()
    return fit(sample["span"].tolist(), sample["lang"].tolist())


def predict(docs: DataFrame, field: Field, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The named ``columns`` with ``lang_pred`` and ``score``, the predicted language's share of the text's words."""
    shared = prepare_session(docs.sparkSession).sparkContext.broadcast(field)
    key = uuid.uuid4().hex
    columns = [c for c in columns if c not in ("lang_pred", "score")]

    # A text that is returned as well is sent to the workers once.
    source = "text" if "text" in columns and docs.schema["text"].dataType == T.StringType() else "predict_from"

    def run(batches):
        labeller = kept_tool(("labeller", key), lambda: Labeller(shared.value))
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for whole in batches:
            for first, last in row_slices(text_buffer(whole[source])[1], _SLICE_BYTES):
                batch = whole.slice(first, last - first)
                texts = batch[source].to_pylist()
                shares = labeller.shares(texts)
                shares = np.hstack([shares, np.zeros((len(texts), 1))])
                best = shares.argmax(1)
                score = shares[np.arange(len(best)), best]
                letters = np.fromiter((s > 0 and any(map(str.isalpha, t)) for s, t in zip(score, texts)), bool, len(texts))
                best[~letters] = -1
                found = [pa.array(names[best], pa.string()), pa.array(np.where(letters, np.minimum(score, 1), 0.0))]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), *found], [*columns, "lang_pred", "score"])

    rows = docs.select(*columns, *([] if source == "text" else [F.col("text").cast("string").alias(source)]))
    schema = T.StructType([docs.schema[c] for c in columns]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language after learning from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    found = predict(docs, train(docs, ~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
