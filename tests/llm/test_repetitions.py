"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barwatch.llm import repetitions
from barwatch.llm.words import mix


def runs_plainly(words: list) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            run = words[start : start + length]
            if length >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def found_in(texts: list[list[int]]) -> list[list[tuple]]:
    words = mix(np.array([w + 1 for text in texts for w in text], np.uint64))
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
    return [[tuple(run) for run in runs] for runs in repetitions.runs_by_text(words, bounds)]


_BLOCK = st.lists(st.integers(0, 3), min_size=1, max_size=30)
_TEXT = st.lists(st.tuples(_BLOCK, st.integers(1, 9)), max_size=6).map(lambda parts: [w for block, n in parts for w in block * n])


@settings(max_examples=300, deadline=None)
@given(st.lists(_TEXT, min_size=1, max_size=3))
def test_all_runs_are_found_and_no_others(texts):
    assert found_in(texts) == [runs_plainly(text) for text in texts]


def test_long_periods_and_runs_within_runs():
    rng = random.Random(5)
    block = [rng.randrange(50) for _ in range(700)]
    inner = ([1, 2, 3] * 9 + [4]) * 5
    text = block * 4 + block[:13] + inner
    assert found_in([text, block * 3, inner]) == [runs_plainly(text), [], runs_plainly(inner)]
    assert (0, 2813, 700) in found_in([text])[0]


def test_collapsed_texts_and_digests(spark, no_docs):
    rows = [(1, "So  so so so so\tso on."), (2, None), (3, " \n"), (4, "a b a b a b a"), (5, "é x " * 40_000), (5, "é x " * 40_000), (None, "w " * 9)]
    docs = spark.createDataFrame([(*r, 1, "s") for r in rows], "doc_id long, text string, runs int, collapsed string")
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in repetitions.collapse_repetitions(docs).collect())
    long = (5, [(0, 80_000, 2)], "é x")
    assert got == [(0, [(0, 9, 1)], "w"), (1, [], "So so so so so so on."), (2, [], ""), (3, [], ""), (4, [], "a b a b a b a"), long, long]
    digests = {r.doc_id: r for r in repetitions.repetition_digests(docs).collect()}
    empty, sha = hashlib.sha256(b"").hexdigest(), hashlib.sha256
    assert tuple(digests[2])[1:] == (0, None, None, None, None, empty, empty)
    assert tuple(digests[5])[1:] == (1, 0, 80_000, 2, 40_000_000, sha(b"0,80000,2\n").hexdigest(), sha("é x".encode()).hexdigest())
    assert repetitions.repetition_digests(no_docs).count() == 0


def test_the_run_with_most_periods_counts_and_then_the_first(spark):
    text = "a a a a a a x b c b c b c b c b c b c y d d d d d d"
    row = repetitions.repetition_digests(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 6, 1, 6000)
