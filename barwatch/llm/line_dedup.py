"""Remove passages that an earlier document already holds, found by windows of three lines.

A line is a sentence. One of more than twelve words is cut after the word with the
highest hash of every seven in a row, so where a line ends depends on the words
nearby alone, and a passage gives the same lines wherever it stands and however its
document is wrapped. From every line on, the next three are hashed as a window, or
as many more as it takes to have ten words; letter case of A-Z and white space do
not count. Any 50 words in a row hold a window. Where a window occurs more than
once, its first occurrence stays, by document identifier and then by position, and
the lines of all later ones are removed. Overlapping windows are merged, so each
covered line goes once, and of every line the first occurrence is left.

Texts of fewer than three lines or ten words have no window and stay as they are.
Null texts stay null, rows without an identifier are left alone, rows that share
an identifier count as one document, and an empty table gives no rows.

Windows are counted with partial aggregation, so one that occurs in a third of
all documents is added up before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwatch.config import prepare_session
from barwatch.llm.tables import keep, read_table
from barwatch.llm.words import Slice, span_hashes, word_slices

WINDOW = 3
MIN_WINDOW_WORDS = 10
#: Longer sentences are cut, once at least in every CUT_WORDS words.
LINE_WORDS = 12
CUT_WORDS = 7

_ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))


class Lines(NamedTuple):
    """Lines of a slice of texts: row i has lines bounds[i] to bounds[i + 1]."""

    bounds: np.ndarray
    starts: np.ndarray
    #: Row i has windows window_bounds[i] to window_bounds[i + 1]; each covers lines first to last - 1.
    window_bounds: np.ndarray
    windows: np.ndarray
    first: np.ndarray
    last: np.ndarray


def _cuts(hashes: np.ndarray, sentence: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The words after which long sentences are cut: the last highest hash of every few words in a row."""
    n = max(0, len(hashes) - CUT_WORDS + 1)
    best, at = hashes[:n], np.arange(n)
    for k in range(1, CUT_WORDS):
        higher = hashes[k : k + n] >= best
        best, at = np.where(higher, hashes[k : k + n], best), np.where(higher, np.arange(k, k + n), at)
    return at[(sentence[:n] == sentence[len(sentence) - n :]) & (lengths[sentence[:n]] > LINE_WORDS)]


def lines_of(part: Slice) -> Lines:
    """Cut a slice of texts into lines and hash the windows that begin or end with each."""
    n, rows = len(part.starts), len(part.bounds) - 1
    if not n:
        none = np.zeros(0, np.int64)
        return Lines(np.zeros(rows + 1, np.int64), none, np.zeros(rows + 1, np.int64), np.zeros(0, np.uint64), none, none)
    first = np.ones(n + 1, bool)
    first[1:n] = _ENDS_SENTENCE[part.data[part.ends[:-1] - 1]]
    first[part.bounds] = True
    edges = np.flatnonzero(first)
    lengths = np.diff(edges)
    first[_cuts(part.hashes, np.repeat(np.arange(len(lengths)), lengths), lengths) + 1] = True
    edges = np.flatnonzero(first)
    bounds = np.searchsorted(edges, part.bounds)
    line = np.arange(len(edges) - 1)
    row = np.repeat(np.arange(rows), np.diff(bounds))
    # The shortest window from each line on, and the shortest up to each line where that is another one.
    last = np.maximum(line + WINDOW, np.searchsorted(edges, edges[:-1] + MIN_WINDOW_WORDS))
    back = np.minimum(line + 1 - WINDOW, np.searchsorted(edges, edges[1:] - MIN_WINDOW_WORDS, "right") - 1)
    onward = last <= bounds[row + 1]
    upward = (back >= bounds[row]) & (last[np.maximum(back, 0)] != line + 1)
    begin, end = np.append(line[onward], back[upward]), np.append(last[onward], line[upward] + 1)
    order = np.argsort(begin, kind="stable")
    begin, end = begin[order], end[order]
    windows = span_hashes(part.hashes, edges[begin], edges[end])
    return Lines(bounds, part.starts[edges[:-1]], np.searchsorted(begin, bounds), windows, begin, end)


def _window_rows(batches):
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for part in word_slices(batch["text"]):
            lines = lines_of(part)
            row = np.repeat(np.arange(len(lines.bounds) - 1), np.diff(lines.window_bounds))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(lines.windows.view(np.int64)),
                    pa.array(ids[part.first + row].astype(np.int64)),
                    pa.array((np.arange(len(row)) - lines.window_bounds[row]).astype(np.int32)),
                ],
                ["window", "doc_id", "at"],
            )


def later_windows(docs: DataFrame) -> DataFrame:
    """For each document with any, the places of its windows that an earlier document holds."""
    prepare_session(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null and text is not null")
    windows = texts.mapInArrow(_window_rows, "window long, doc_id long, at int")
    firsts = windows.groupBy("window").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    # Stored, so that the join reads both sides as they were dealt and can split a window that very many documents hold.
    firsts = keep(firsts.filter("first_doc < last_doc").drop("last_doc"), "repeated-windows")
    later = windows.join(firsts, "window").filter("doc_id > first_doc")
    return later.groupBy("doc_id").agg(F.collect_set("at").alias("later"))


def _cover(lines: Lines, row: int, later: np.ndarray | None) -> np.ndarray:
    """Which lines of a row are covered by a window seen before, in another document or in this one."""
    own = slice(lines.window_bounds[row], lines.window_bounds[row + 1])
    repeated = np.ones(own.stop - own.start, bool)
    repeated[np.unique(lines.windows[own], return_index=True)[1]] = False
    if later is not None:
        repeated[later] = True
    n = lines.bounds[row + 1] - lines.bounds[row]
    begun = np.bincount(lines.first[own][repeated] - lines.bounds[row], minlength=n + 1)
    ended = np.bincount(lines.last[own][repeated] - lines.bounds[row], minlength=n + 1)
    return np.cumsum(begun - ended)[:n] > 0


def _strip(columns: list[str]):
    def run(batches):
        for batch in batches:
            texts = batch["text"].to_pylist()
            total, removed = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            later = batch["later_windows"].to_pylist()
            for part in word_slices(batch["text"]):
                lines = lines_of(part)
                for i in range(len(lines.bounds) - 1):
                    row = part.first + i
                    covered = _cover(lines, i, later[row])
                    total[row], removed[row] = len(covered), covered.sum()
                    if removed[row]:
                        text = texts[row].encode()
                        own = lines.starts[lines.bounds[i] : lines.bounds[i + 1]]
                        # Lines are cut at their first word; what stands before the first one goes with it.
                        cuts = np.append(own - own[0] + len(text) - len(text.lstrip(b" \t\n\v\f\r")), len(text))
                        texts[row] = b"".join([text[cuts[k] : cuts[k + 1]] for k in np.flatnonzero(~covered)]).decode()
            others = [batch[c] for c in columns]
            found = [pa.array(texts, pa.string()), pa.array(total), pa.array(removed)]
            yield pa.RecordBatch.from_arrays([*others, *found], [*columns, "text", "n_lines", "n_removed"])

    return run


def remove_repeats(docs: DataFrame, columns: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The named ``columns`` with the ``text`` that is left, and how many lines the text had and lost."""
    columns = [c for c in columns if c not in ("text", "n_lines", "n_removed")]
    later = later_windows(docs).select(F.col("doc_id").alias("later_id"), F.col("later").alias("later_windows"))
    texts = docs.select(*columns, F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("own_id"))
    marked = texts.join(later, F.col("own_id") == F.col("later_id"), "left").drop("own_id", "later_id")
    schema = T.StructType([docs.schema[c] for c in columns])
    schema = schema.add("text", "string").add("n_lines", "long").add("n_removed", "long")
    return marked.mapInArrow(_strip(columns), schema)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document less the passages that earlier documents hold."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
