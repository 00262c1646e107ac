"""Documents whose sets of word shingles overlap: a similarity join by T-occurrence search.

Two documents link when their sets share at least ``percent`` of their union.
Sets that are equal are handled once, as one node, so copies cost nothing more.

*Blocking.* Linked sets differ in few shingles. The range of hashes is cut into
more parts than there can be differences, so linked sets agree on a known number
of parts at least. A hash of each part is a key. Sets that share that many keys
with others, which text with merely a passage in common does not, are searched;
keys in common lead from one to the next and so form clusters. No link is lost.

*Search.* Within a cluster, shingles lead to lists of the sets that hold them. A
partner must occur on at least T of a set's lists. The longest lists are set
aside, the short ones are merged, and only sets that occur often enough there are
looked up by binary search in the long ones (DivideSkip). Sets that are already
connected need not be compared again, so a large group of near copies takes few
searches. Clusters too large for one task are searched in pairs of blocks.

A text with fewer words than a shingle has its whole sequence as one shingle. A
null or empty text, or one without words, has an empty set and links with
nothing. Repeated rows link with each other. Rows without an identifier are left
out, an empty table gives no rows, and other columns are ignored. Shingles and
sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import prepare_session
from barwatch.llm.bits import rows_listed
from barwatch.llm.components import connected_components
from barwatch.llm.tables import keep, read_table
from barwatch.llm.words import Slice, mix, runs, word_slices

SHINGLE_WORDS = 4
PERCENT = 85
#: Shingles that one search task holds.
BLOCK_SHINGLES = 4_000_000


def shingle_sets(part: Slice, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a slice, and where each text's begin."""
    rows = len(part.bounds) - 1
    n_words = np.diff(part.bounds)
    owner = np.repeat(np.arange(rows), n_words)
    windows = runs(part.hashes, width)
    inside = owner[: len(windows)] == owner[width - 1 :][: len(windows)]
    owners, hashes = [owner[: len(windows)][inside]], [windows[inside]]
    for n in range(1, width):
        short = np.flatnonzero(n_words == n)
        if len(short):
            whole = runs(part.hashes, n)[part.bounds[short]]
            owners.append(short)
            hashes.append(mix(whole + np.uint64(n)))
    owners, hashes = np.concatenate(owners), np.concatenate(hashes)
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.searchsorted(owners[new], np.arange(rows + 1))


def _size_groups(percent: int, largest: int) -> np.ndarray:
    """Upper set sizes of overlapping groups; linked sets have a group in common."""
    tops = [max(1, (99 + percent) // (2 * (100 - percent)))]
    while len(tops) < 2 or tops[-2] < largest:
        tops.append(max(tops[-1] * 3 // 2, -(-100 * (tops[-1] + 1) // percent)))
    return np.array(tops)


def set_ids(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes + np.uint64(1))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def part_keys(hashes: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all sets, the set that each belongs to, and how many keys a set shares with any other it links with."""
    sizes = np.diff(bounds)
    tops = _size_groups(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(tops, sizes)
    keys, owners, needed = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.full(len(sizes), np.iinfo(np.int64).max)
    # A set near the top of its group can also link with sets of the next one.
    upper = 100 * sizes >= percent * (tops[own] + 1)
    for group, rows in ((own, np.flatnonzero(sizes > 0)), (own + 1, np.flatnonzero(upper & (sizes > 0)))):
        differences = (100 - percent) * 2 * tops[group[rows]] // (100 + percent)
        rows, differences = rows[differences > 0], differences[differences > 0]
        if not len(rows):
            continue
        spare = 1 + differences // 4
        parts = differences + 1 + spare
        first = np.cumsum(parts) - parts
        size = sizes[rows]
        of = np.repeat(np.arange(len(rows)), size)
        flat = hashes[np.arange(size.sum()) - (np.cumsum(size) - size)[of] + bounds[rows][of]]
        slot = first[of] + ((flat >> np.uint64(32)) * parts[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        begin = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
        total = np.zeros(int(parts.sum()), np.uint64)
        total[slot[begin]] = np.add.reduceat(mix(flat), begin)
        filled = np.zeros(len(total), bool)
        filled[slot[begin]] = True
        of_part = np.repeat(np.arange(len(rows)), parts)
        # Parts without a shingle say little. They are only needed by sets with more of them than are spare.
        empty = parts - np.bincount(of_part[filled], minlength=len(rows))
        used = filled | (empty > spare)[of_part]
        needed[rows] = np.minimum(needed[rows], np.where(empty > spare, 1, 1 + spare - empty))
        place = np.arange(len(total)) - first[of_part]
        salt = (group[rows][of_part] * (1 << 32) + np.where(filled, 0, place + 1)).astype(np.uint64)
        keys.append(mix(total + salt * np.uint64(0x9E3779B97F4A7C15))[used])
        owners.append(rows[of_part[used]])
    return np.concatenate(keys), np.concatenate(owners), needed


def _set_rows(width: int, percent: int):
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for part in word_slices(batch["text"]):
                hashes, bounds = shingle_sets(part, width)
                sizes = np.diff(bounds)
                sets = set_ids(hashes, bounds)
                keys, owners, needed = part_keys(hashes, bounds, percent)
                # Copies have the same keys, so a task gives those of the first one only.
                first = np.zeros(len(sizes), bool)
                for i, value in enumerate(sets.tolist()):
                    if value not in seen:
                        seen.add(value)
                        first[i] = True
                keys, owners = keys[first[owners]], owners[first[owners]]
                order = np.argsort(owners, kind="stable")
                offsets = np.searchsorted(owners[order], np.arange(len(sizes) + 1))
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(keys[order].view(np.int64)))
                ids = batch["doc_id"].slice(part.first, len(sizes))
                columns = [ids, pa.array(sizes), pa.array(sets, mask=sizes == 0), pa.array(needed), lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "needed", "keys"])

    return run


def _same_key(batches) -> Iterator[pa.RecordBatch]:
    """Link each set to the first one with its key, over rows sorted by key, and count the keys behind each link.

    The first set is linked to itself for each key that others share with it.
    """
    last = first = None
    for batch in batches:
        key, node = batch["key"].to_numpy(), batch["set_id"].to_numpy()
        if not len(key):
            continue
        begin = np.append(True, key[1:] != key[:-1])
        begin[0] = key[0] != last
        heads = node[begin]
        at = np.cumsum(begin)
        head = np.append(first if first is not None else 0, heads)[at]
        last, first = key[-1], head[-1]
        later = np.flatnonzero(node != head)
        shared = later[np.append(True, key[later][1:] != key[later][:-1])[: len(later)]]
        pairs = np.concatenate([np.stack([node[later], head[later]], 1), np.stack([head[shared], head[shared]], 1)])
        pairs, n = np.unique(pairs, axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy()), pa.array(n)], ["a", "b", "n"])


class _Groups:
    """Disjoint groups, with the number of members that have not been searched for yet."""

    def __init__(self, n: int):
        self.up = list(range(n))
        self.left = Counter(dict.fromkeys(range(n), 1))
        self.largest = 0

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        if i == j:
            return False
        self.up[j] = i
        if moved := self.left.pop(j, 0):
            self.left[i] += moved
        if self.largest == j or self.left.get(i, 0) > self.left.get(self.largest, 0):
            self.largest = i
        return True

    def searched(self, i: int) -> None:
        i = self.root(i)
        self.left[i] -= 1
        if not self.left[i]:
            del self.left[i]


class Lists:
    """Inverted lists over a cluster of sets."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        _, self.lists_of = np.unique(np.concatenate(sets), return_inverse=True)
        self.holders = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(self.lists_of, kind="stable")]
        self.lengths = np.bincount(self.lists_of)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _list(self, i: int) -> np.ndarray:
        return self.holders[self.starts[i] : self.starts[i] + self.lengths[i]]

    def partners(self, query: int, wanted) -> np.ndarray:
        """Sets among those ``wanted`` that link with the query."""
        size = int(self.sizes[query])
        lists = self.lists_of[self.ends[query] - size : self.ends[query]]
        lists = lists[np.argsort(self.lengths[lists], kind="stable")]
        needed = -(-self.percent * size // 100)
        longest = int(self.lengths[lists[-1]])
        aside = min(needed - 1, int(needed / (0.01 * math.log2(longest + 1) + 1)))
        short, long_ = lists[: size - aside], lists[size - aside :]
        merged = np.concatenate([self._list(i) for i in short])
        merged.sort(kind="stable")
        begin = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
        count = np.diff(np.append(begin, len(merged)))
        found = merged[begin]
        enough = (count >= needed - aside) & (found != query)
        found, count = found[enough], count[enough]
        fits = wanted(found) & (100 * np.minimum(self.sizes[found], size) >= self.percent * np.maximum(self.sizes[found], size))
        found, count = found[fits], count[fits]
        for done, i in enumerate(long_):
            if not len(found):
                break
            holders = self._list(i)
            at = np.searchsorted(holders, found)
            count = count + (holders[np.minimum(at, len(holders) - 1)] == found)
            if done % 16 == 15:
                possible = count + (len(long_) - done - 1) >= needed
                found, count = found[possible], count[possible]
        return found[100 * count >= self.percent * (self.sizes[found] + size - count)]


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of a cluster which links connect at all."""
    lists, groups, found = Lists(sets, percent), _Groups(len(sets)), []
    waiting = range(len(sets))
    # Once all sets not yet searched for are connected, no search can connect anything new. Members of
    # the largest group wait, as most of them never need a search.
    while len(groups.left) > 1:
        later = []
        for query in waiting:
            own = groups.root(query)
            if own == groups.largest and query != waiting[-1]:
                later.append(query)
                continue
            groups.searched(query)
            partners = lists.partners(query, lambda ids: np.array([groups.root(i) != own for i in ids.tolist()], bool))
            found += [(query, other) for other in partners.tolist() if groups.join(query, other)]
            if len(groups.left) <= 1:
                break
        waiting = later
    return found


def _search(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id").sort_values("set_id")
        ids = group["set_id"].to_numpy()
        found = np.array(links([np.frombuffer(s, np.uint64) for s in group["shingles"]], percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return run


def _shingle_rows(width: int):
    def run(batches):
        for batch in batches:
            for part in word_slices(batch["text"]):
                hashes, bounds = shingle_sets(part, width)
                rows = pa.array([hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                kept = [batch[c].slice(part.first, len(rows)) for c in ("cluster", "task", "set_id")]
                found = pa.RecordBatch.from_arrays([*kept, rows], ["cluster", "task", "set_id", "shingles"])
                # Where rows share an identifier, only the text that gave the set counts.
                yield found.filter(pa.array(set_ids(hashes, bounds) == kept[2].to_numpy()))

    return run


def similar_documents(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """``doc_id``, the size of its set, and ``component_id``, the smallest identifier that links lead to."""
    prepare_session(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
    sets = texts.mapInArrow(_set_rows(width, percent), "doc_id long, n_shingles long, set_id long, needed long, keys array<long>")
    sets = keep(sets, "shingle-sets")

    keyed = sets.select("set_id", F.explode("keys").alias("key")).repartition("key").sortWithinPartitions("key", "set_id")
    shared = keyed.mapInArrow(_same_key, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("shared"))
    shared = keep(shared, "shared-keys")

    # Most sets share a key or two with others because of a common passage. Only those that share as many
    # as a link takes are searched; the others may still lead from one such set to another.
    nodes = sets.filter("set_id is not null").groupBy("set_id")
    nodes = nodes.agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"), F.min("needed").alias("needed"))
    found = shared.groupBy(F.col("a").alias("set_id")).agg(F.sum("shared").alias("shared"))
    nodes = keep(found.join(nodes, "set_id").filter("shared >= needed").drop("shared", "needed"), "candidates")
    edges = shared.filter("a <> b").join(nodes.select(F.col("set_id").alias("a")), "a", "left_semi").select("a", "b")
    clusters = connected_components(edges).select(F.col("node").alias("set_id"), F.col("component").alias("cluster"))
    members = keep(clusters.join(nodes, "set_id"), "clusters")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n") / block_shingles).alias("blocks"))
    # A pair of blocks (low, high) is task low * blocks + high; each block takes part in one task per block.
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    tasks = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: F.least(own, b) * F.col("blocks") + F.greatest(own, b)
    )
    members = members.join(blocks, "cluster").select("doc_id", "set_id", "cluster", tasks.alias("tasks"))
    # Few texts are in a cluster; the others stay where they are read.
    found = rows_listed(texts, "doc_id", members.select("doc_id")).join(members, "doc_id").select("cluster", F.explode("tasks").alias("task"), "set_id", "text")
    found = found.mapInArrow(_shingle_rows(width), "cluster long, task long, set_id long, shingles binary")
    found = found.groupBy("cluster", "task").applyInPandas(_search(percent), "a long, b long")
    linked = connected_components(found).select(F.col("node").alias("set_id"), "component")

    placed = sets.select("doc_id", "n_shingles", "set_id").join(linked, "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    least = placed.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or through others."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
