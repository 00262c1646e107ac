"""Periodic runs of words: stretches that repeat one sequence of words over and over.

A run with period q is a stretch in which words q apart are equal, q is the least
such distance and no neighbouring word continues it. Runs of at least four periods
are found exactly, in time that hardly grows faster than the text:

*Scales.* For each power of two t, a synchronising set picks about one in t/2
positions: those whose next t words have the least hash among their neighbours. So
the choice depends only on the words that follow, and equal stretches are picked
at the same places.

*Proposals.* Two picked positions in a row with equal context, the next 2t words,
that lie t to 2t words apart give a period. Every run of that period holds such a pair.

*Small periods.* Inside a stretch with a period much smaller than t all positions
look alike and none is picked. Such stretches are known by then: periods below four
come from comparing the text with itself shifted, longer ones from smaller scales.

Documents are worked through in slices, side by side in one array with a word that
occurs nowhere else between them. Words are told apart by 64-bit hashes. A null or
empty text has no words and no runs; repeated rows are treated each for itself, an
empty table gives no rows, and columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwatch.config import prepare_session
from barwatch.llm.words import mix, word_slices

PERIODS, LEAST_WORDS = 4, 6
#: Periods below this come from comparing the text with itself.
_SYNCHRONISED = 4
_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
_FIRST, _SECOND = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x9FB21C651E98DF25)


class Run(NamedTuple):
    """Words ``start`` to ``start + length - 1`` repeat the first ``period`` of them."""

    start: int
    length: int
    period: int


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the true values begin and end."""
    change = np.flatnonzero(np.diff(np.concatenate(([False], same, [False]))))
    return change[::2], change[1::2]


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = values
    padded = padded.reshape(blocks, width)
    to_end = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    from_start = np.minimum.accumulate(padded, axis=1).ravel()
    n = len(values) - width + 1
    return np.minimum(to_end[:n], from_start[width - 1 : width - 1 + n])


def _extent(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` with the given period."""
    end, step = at, 64
    while end < len(words) - period:
        upto = min(end + step, len(words) - period)
        differ = words[end:upto] != words[end + period : upto + period]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = upto, 2 * step
    start, step = at, 64
    while start:
        since = max(0, start - step)
        differ = (words[since:start] != words[since + period : start + period])[::-1]
        if differ.any():
            start -= int(differ.argmax())
            break
        start, step = since, 2 * step
    return start, end + period


def _small_periods(words: np.ndarray) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, _SYNCHRONISED):
        starts, ends = _stretches(words[:-period] == words[period:])
        ends = ends + period
        long = ends - starts >= PERIODS * period
        for a, b in zip(starts[long].tolist(), ends[long].tolist()):
            if period == 1 or (words[a : a + period] != words[a]).any():
                found.append((a, b, period))
    return found


def _synchronised(hashes: np.ndarray, scale: int, known: np.ndarray) -> np.ndarray:
    """Positions picked at a scale; ``hashes`` has one value for each ``scale`` words in a row."""
    n = len(hashes)
    # Where the next words repeat a much smaller period, the position cannot be picked by them.
    covered = np.zeros(n + 1, np.int64)
    if len(known):
        small = known[(known[:, 2] * PERIODS <= scale) & (known[:, 1] - known[:, 0] >= scale)]
        np.add.at(covered, small[:, 0], 1)
        np.add.at(covered, small[:, 1] - scale + 1, -1)
    never = np.iinfo(np.uint64).max
    values = np.where(np.cumsum(covered[:-1]) > 0, never, hashes)
    least = _least_of(values, scale + 1)
    return np.flatnonzero((least != never) & ((values[: len(least)] == least) | (values[scale:] == least)))


def periodic_stretches(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, end, period) of every run of at least four periods; ``longest`` bounds the length of any run."""
    longest = len(words) if longest is None else longest
    if longest < PERIODS:
        return []
    found = _small_periods(words)
    hashes, scale = words, 1
    while PERIODS * scale <= longest:
        double = mix(hashes[:-scale] * _FIRST + mix(hashes[scale:] * _SECOND)) if len(hashes) > scale else hashes[:0]
        if scale >= _SYNCHRONISED and len(hashes) > scale + 1:
            at = _synchronised(hashes, scale, np.array(found, np.int64).reshape(-1, 3))
            at = at[at < len(double)]
            order = np.argsort(double[at], kind="stable")
            context, at = double[at][order], at[order]
            apart = np.diff(at)
            near = np.flatnonzero((context[1:] == context[:-1]) & (apart >= scale) & (apart < 2 * scale))
            reached: dict[int, int] = {}
            for start, period in sorted(zip(at[near].tolist(), apart[near].tolist())):
                if reached.get(period, -1) <= start:
                    a, b = _extent(words, start, period)
                    reached[period] = b - period
                    if b - a >= PERIODS * period:
                        found.append((a, b, period))
        hashes, scale = double, 2 * scale
    return found


def runs_by_text(hashes: np.ndarray, bounds: np.ndarray) -> list[list[Run]]:
    """The runs of each text; text i has words ``bounds[i]`` to ``bounds[i + 1]``."""
    found: list[list[Run]] = [[] for _ in bounds[1:]]
    sizes = np.diff(bounds)
    if not len(hashes):
        return found
    # A word of its own ends each text, so no stretch goes over from one to the next.
    at = np.arange(len(hashes)) + np.repeat(np.arange(len(sizes)), sizes)
    words = mix(np.arange(1, len(hashes) + len(sizes) + 1, dtype=np.uint64) * _SECOND)
    words[at] = hashes
    starts = bounds[:-1] + np.arange(len(sizes))
    for a, b, period in periodic_stretches(words, int(sizes.max())):
        if b - a >= LEAST_WORDS:
            text = int(np.searchsorted(starts, a, "right")) - 1
            found[text].append(Run(a - int(starts[text]), b - a, period))
    for runs in found:
        runs.sort(key=lambda run: (run.start, run.period))
    return found


def kept_words(n: int, runs: list[Run]) -> np.ndarray:
    """Numbers of the words that no run repeats: the first period of each run stays unless another run repeats it."""
    keep = np.ones(n, bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return np.flatnonzero(keep)


def _treated(texts: pa.Array) -> Iterator[tuple[list[Run], str]]:
    """The runs of each text, and its words without repetitions."""
    for words in word_slices(texts, fold_case=False):
        data = words.data.tobytes()
        for i, runs in enumerate(runs_by_text(words.hashes, words.bounds)):
            a, b = words.bounds[i], words.bounds[i + 1]
            text = data[words.starts[a] : words.ends[b - 1]].split() if a < b else []
            if runs:
                text = [text[k] for k in kept_words(len(text), runs).tolist()]
            yield runs, b" ".join(text).decode()


def collapse_repetitions(docs: DataFrame) -> DataFrame:
    """``doc_id``, the periodic ``runs`` of each text by start and period, and its words without the repetitions, joined by single spaces."""
    prepare_session(docs.sparkSession)

    def run(batches):
        for batch in batches:
            runs, texts = [], []
            for found, text in _treated(batch["text"]):
                runs.append([r._asdict() for r in found])
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, _RUNS), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the one with most periods, and checksums of all runs and of the text without repetitions.

    Where several runs have as many periods, the first one counts, and then that of the smallest period.
    """
    more = "best IS NULL OR run.length * best.period > best.length * run.period"
    best = f"aggregate(runs, cast(NULL AS struct<start: long, length: long, period: long>), (best, run) -> IF({more}, run, best))"
    lines = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')"
    return (
        collapse_repetitions(docs)
        .select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.expr(best).alias("best"), F.expr(lines).alias("lines"), "collapsed")
        .select(
            "doc_id", "n_runs", "best.start", "best.length", "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
