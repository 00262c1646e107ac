"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from barwatch.llm import phrases
from barwatch.llm.words import mix


def mined_plainly(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """Every phrase of each language with its counts, by the definition."""
    sizes, counts = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate({i: i + 32 for i in range(65, 91)})):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= n[q]}
        scored = []
        for p in frequent.keys() - covered:
            score, _, left, right = min((1_000_000 * n[p] ** 2 // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -n[p], " ".join(p).encode(), left, right))
        ordered = enumerate(sorted(scored)[:top], 1)
        found += [(lang, i, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in ordered]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up speech in which some words follow each other more often than chance, with odd rows."""
    rng = random.Random(3)
    fixed = ["ka Lo", "mi ru ta", "Ézo ne", "ka lo mi"]
    words = "ka lo mi ru ta ne ézo a b c d e f g h".split()
    rows = []
    for i in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 80))]
        text = "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".", "\n", "\x1f"]) for p in parts)
        rows.append((text, rng.choice(["aa", "aa", "bb", None])))
    return [*rows, rows[0], (None, "aa"), ("", None), (" \t.\n", "cc"), ("ka lo " * 5000, "aa")]


@pytest.mark.parametrize("top", [7, 2000])
def test_phrases_equal_a_plain_count(spark, texts, top):
    rows = [(text, lang, 1, "x", 2, 3) for text, lang in texts]
    docs = spark.createDataFrame(rows, "text string, lang string, n int, unit string, left int, score int").repartition(5)
    got = sorted(tuple(r) for r in phrases.mine_phrases(docs, min_count=10, top=top).collect())
    assert got == mined_plainly(texts, 10, top)
    assert got


def test_no_documents_give_no_phrases(spark, no_docs):
    assert phrases.mine_phrases(no_docs).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_000_019, 7_000_000_000_003, 5_000_000_000_011
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases._score("a", "l", "r"))
    assert row.first()[0] == 1_000_000 * a * a // (left * right)


def test_full_and_thin_tiles_and_rare_units_give_all_pairs():
    rng = np.random.default_rng(1)
    units = mix(np.arange(1, 3001, dtype=np.uint64))
    ranked = units[:2500]
    left, right = (np.minimum(rng.geometric(0.004, 300_000), 3000) - 1 for _ in range(2))
    counts = phrases.PairCounts(ranked, gathered=120_000)
    found = Counter()
    for part in (slice(0, 100_000), slice(100_000, 250_000), slice(250_000, None)):
        for rows in counts.add(units[left[part]], units[right[part]]):
            found.update({(a, b): n for a, b, n in zip(*(c.to_pylist() for c in rows.columns))})
    for rows in counts.flush():
        found.update({(a, b): n for a, b, n in zip(*(c.to_pylist() for c in rows.columns))})
    signed = units.view(np.int64).tolist()
    assert found == Counter((signed[a], signed[b]) for a, b in zip(left.tolist(), right.tolist()))
