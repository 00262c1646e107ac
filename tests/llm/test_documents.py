"""Document operators against brute-force versions on small rows."""

from __future__ import annotations

import math
import random
import time
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwatch.llm import jaccard, language, language_model, license_scan, line_dedup, nearest, ngram_trie, quality, sharding
from barwatch.llm.tables import drawn
from barwatch.llm.words import word_slices

WORD = re.compile(r"[^\x20\x09-\x0D]+").findall


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_shards_share_the_mixture(docs, rows, no_docs):
    placed = sharding.interleave(docs, shards=4, cells=16).toPandas().merge(docs.select("doc_id", "source").toPandas())
    counts = placed.groupby("shard")["slot"].agg(["count", "min", "max"])
    assert len(placed) == len(rows) and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all()
    hot = placed[placed["source"] == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2
    assert sharding.interleave(no_docs).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((400, 16))
    vectors[7] = vectors[8] = vectors[100]
    data = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    data += [(900, None, "x"), (1000, [0.0] * 16, "x"), (1001, [math.nan] * 16, "x"), (1002, [None] * 16, "x"), (1003, [1.0], "x")]
    df = spark.createDataFrame(data, "vec_id long, embedding array<double>, rank string")
    got = nearest.nearest_vectors(df, F.col("vec_id") % 100 == 0, query_block=2).toPandas().sort_values(["query_id", "rank"])
    found = 0
    for query in (0, 100, 200, 300):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(400), distance)) if i != query][:10]
        found += len(set(best) & set(got[got["query_id"] == query]["vec_id"]))
    assert len(got) == 40 and found >= 36
    assert got[got["query_id"] == 100]["vec_id"].tolist()[:2] == [7, 8]
    assert nearest.nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_quality_counts_equal_brute_force(docs, rows, no_docs):
    got = {r["doc_id"]: r for r in quality.clean_lines(docs).collect()}
    for doc_id, text, *_ in rows:
        words = WORD(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(i, i + 3)}
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
    assert got[3]["kept"] and got[3]["clean_text"] == rows[3][1]
    assert quality.clean_lines(no_docs).count() == 0


def test_lines_that_are_no_prose_fail(spark):
    lines = ["He left early.", "no end of a sentence", "Home | About | Contact.", "Click here.", "WOW!! BUY!! NOW!!", "All rights reserved."]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r["line"] for r in df.filter(quality.line_passes(F.col("line"))).collect()] == lines[:1]


def test_languages_of_documents_not_learned_from(docs, rows, no_docs):
    field = language.train(docs, ~language.held_out(F.col("doc_id")))
    got = {r["doc_id"]: r for r in language.predict(docs, field).collect()}
    assert len(got) == len(rows)
    for doc_id, text, lang, *_ in rows:
        assert 0 <= got[doc_id]["score"] <= 1
        if not any(map(str.isalpha, text or "")):
            assert got[doc_id]["lang_pred"] == language.UNDETERMINED
        elif doc_id < 60:
            assert got[doc_id]["lang_pred"] == lang
    assert language.predict(no_docs, field).count() == 0
    assert {r["lang_pred"] for r in language.predict(docs, language.train(no_docs, F.lit(True))).collect()} == {"und"}


def test_code_switched_words_are_labelled_in_context():
    field = language.fit(["ka lo mi ru ta"] * 30 + ["schu gret pfon wix"] * 30, ["aa"] * 30 + ["bb"] * 30)
    words = "ka lo mi schu gret pfon".split()
    shares = language.marginals(language.emissions(field.weights, words), np.array([6]), field.transitions)
    assert shares.argmax(1).tolist() == [0, 0, 0, 1, 1, 1]


def test_similar_documents_equal_brute_force(docs, rows, no_docs):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORD(_lower(text))
        sets[doc_id] = {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    expected = {(i, len(sets[i]), group[i]) for i in sets}
    assert {tuple(r) for r in jaccard.similar_documents(docs).collect()} == expected
    # Blocks so small that every group is searched in pairs of blocks.
    assert {tuple(r) for r in jaccard.similar_documents(docs, block_shingles=100).collect()} == expected
    assert jaccard.similar_documents(no_docs).count() == 0


def test_links_equal_brute_force_on_random_sets():
    rng = np.random.default_rng(0)
    for _ in range(40):
        base = rng.integers(0, 1 << 60, (3, 60)).astype(np.uint64)
        sets = [np.unique(np.where(rng.random(60) < 0.05, rng.integers(0, 1 << 60, 60).astype(np.uint64), base[i % 3])) for i in range(12)]
        group = list(range(12))
        for a in range(12):
            for b in range(a):
                if 100 * len(np.intersect1d(sets[a], sets[b])) >= 85 * len(np.union1d(sets[a], sets[b])):
                    group = [group[a] if g == group[b] else g for g in group]
        found = list(range(12))
        for a, b in jaccard.links(sets, 85):
            found = [found[a] if g == found[b] else g for g in found]
        assert len(set(zip(group, found))) == len(set(group)) == len(set(found))


def test_repeated_passages_go_from_later_documents(docs, rows, no_docs):
    got = {r["doc_id"]: r for r in line_dedup.remove_repeats(docs).collect()}
    assert got[0]["text"] == rows[0][1] and got[60]["text"] == ""
    passage = rows[65][1].split("\n")[-1]
    assert got[65]["text"].strip() == passage and passage not in got[66]["text"]
    assert got[67]["text"] is None and got[68]["text"] == "" and got[70]["text"] == "Ka lo."
    assert line_dedup.remove_repeats(no_docs).count() == 0


def test_fifty_shared_words_hold_a_common_window():
    # Made-up words, some of which end a sentence.
    rng = random.Random(5)
    for sentence_ends in (0, 0.02, 0.08, 0.3, 1):
        words = lambda n: ["".join(rng.choices("abcdefgh", k=5)) + "." * (rng.random() < sentence_ends) for _ in range(n)]
        for _ in range(200):
            passage = words(50)
            texts = [" ".join(words(rng.randint(0, 40)) + passage + words(rng.randint(0, 40))) for _ in range(2)]
            texts[1] = texts[1].replace(" ", "\n", 9)
            a, b = (set(line_dedup.lines_of(part).windows.tolist()) for t in texts for part in word_slices(pa.array([t])))
            assert a & b


def test_copies_in_very_short_lines_go(spark):
    text = "She left at noon and nobody in the house had noticed it. No. Why? Go on. I see. You do? Yes. No. Oh. Ah."
    data = [(1, text), (2, "Quite another beginning. " + text), (3, text.replace(" ", "\n"))]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeats(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert got == {1: text, 2: "Quite another beginning. ", 3: ""}


def test_model_scores_equal_brute_force(docs, rows, no_docs):
    learned = [r[0] % 4 > 0 for r in rows]
    texts = [WORD(_lower(r[1])) + [None] for r in rows]
    counts = {k: Counter(tuple(t[i : i + k]) for t, of in zip(texts, learned) if of for i in range(len(t) - k + 1)) for k in (1, 2, 3)}
    total, distinct = sum(counts[1].values()), len(counts[1])
    prior = language_model.PRIOR

    def chance(context, word):
        if not context:
            return (counts[1][(word,)] + 0.5) / (total + 0.5 * (distinct + 1))
        seen = counts[len(context)][context]
        return (counts[len(context) + 1][(*context, word)] + prior * chance(context[1:], word)) / (seen + prior)

    # Every length of n-gram is rounded once.
    step = 3 * 0.5 / ngram_trie.LOG_STEPS
    expected = [sum(math.log10(chance(tuple(words[max(0, i - 2) : i]), w)) for i, w in enumerate(words)) for words in texts]
    for part_words in (language_model.PART_WORDS, 500):
        got = {r["doc_id"]: r for r in language_model.score_documents(docs, F.col("doc_id") % 4 > 0, part_words=part_words).collect()}
        assert len(got) == len(rows)
        for (doc_id, *_), words, score in zip(rows, texts, expected):
            assert abs(got[doc_id]["score"] - score) < step * len(words)
            assert abs(got[doc_id]["base_score"] - sum(math.log10(chance((), w)) for w in words)) < 1e-6
            assert got[doc_id]["n_tokens"] == len(words) and got[doc_id]["train_tokens"] == total
            assert got[doc_id]["n_known"] == sum(counts[1][(w,)] > 0 for w in words)
    assert language_model.score_documents(no_docs, F.lit(True)).count() == 0
    assert language_model.score_documents(docs, F.lit(False)).agg(F.sum("n_known")).first()[0] == 0


def test_the_trie_finds_all_of_its_ngrams_and_no_others():
    draw = np.random.default_rng(3)
    for n, words in ((0, 5), (1, 1), (400, 9), (5000, 70_000)):
        grams = np.unique(draw.integers(0, words, (n, 3)) ** 2, axis=0).reshape(-1, 3)
        trie = ngram_trie.Trie.build(list(grams.T), np.arange(len(grams)).astype(np.uint16)).mapped()
        assert trie.find(list(grams.T)).tolist() == list(range(len(grams)))
        others = draw.integers(0, words + 3, (3000, 3)) ** 2
        place = {tuple(g): i for i, g in enumerate(grams.tolist())}
        assert trie.find(list(others.T)).tolist() == [place.get(tuple(g), -1) for g in others.tolist()]


def test_looking_up_ngrams_costs_less_than_sorting_them():
    grams = np.unique((3000 ** np.random.default_rng(6).random((400_000, 3))).astype(np.int64), axis=0)
    path = list(np.ascontiguousarray(grams.T))
    trie = ngram_trie.Trie.build(path, np.arange(len(grams))).mapped()

    def seconds(work):
        spent = []
        for _ in range(5):
            begin = time.process_time()
            work()
            spent.append(time.process_time() - begin)
        return min(spent)

    assert seconds(lambda: trie.find(path)) < 1.5 * seconds(lambda: np.lexsort(path[::-1]))


def test_numbers_are_ordered_whether_or_not_their_places_fit_behind_them():
    draw = np.random.default_rng(8)
    small, close = draw.integers(0, 50, 3000), draw.integers(0, 50, 3000).astype(np.uint64) + np.uint64(1 << 63)
    for key in (small, close, draw.integers(0, 1 << 63, 3000).astype(np.uint64), small[:1], small[:0]):
        one, of = language_model._sorted(key)
        assert key[one].tolist() == sorted(set(key.tolist())) and key[one][of].tolist() == key.tolist()


def test_notices_are_told_apart(spark, no_docs):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
        "This work is licensed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.": "CC-BY-ND-4.0",
        "Released under GPLv3.": "GPL-3.0",
        "This work is licensed under the GNU General Public License, version 7.": None,
        "This work is licensed under the Wonderland Public License, version 2.0.": None,
        "She had a licence to drive and his permission to leave.": None,
    }
    data = [(i, f"Some words first.\n{notice} More words.") for i, notice in enumerate(notices)] + [(90, None), (91, "")]
    got = license_scan.scan_licenses(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(i, n) for i, n in enumerate(notices.values()) if n}
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_a_vector_that_occurs_twice_is_found_once(spark):
    points = [(i, [float(i), 1.0, -2.0]) for i in range(1, 40)]
    df = spark.createDataFrame([*points, points[5], points[6], points[6], (20, [20.5, 1.0, -2.0])], "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(df, F.col("vec_id") == 7, nearest=4).collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in sorted(got)] == [(1, 6, 1.0), (2, 8, 1.0), (3, 5, 2.0), (4, 9, 2.0)]


def test_tasks_send_no_more_rows_to_the_driver_than_are_drawn(spark):
    rows = spark.range(0, 20_000, 1, 50).select(F.xxhash64("id").alias("draw"), "id")
    got = drawn(rows, "draw", 100)
    assert got.collect() == rows.orderBy("draw").limit(100).collect()
    assert drawn(rows.limit(30), "draw", 100).count() == 30
    assert 100 <= rows.filter(F.col("draw") <= got.agg(F.max("draw")).first()[0]).count() <= 200


def test_labelling_takes_long_texts_in_blocks():
    field = language.Field(["a", "b", "c", "d"], np.zeros((1 << 17, 4), np.float32), np.zeros((4, 4), np.float32))
    labeller = language.Labeller(field)
    tracemalloc.start()
    shares = labeller.shares(["one two three four " * 500] * 400)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert shares == pytest.approx(0.25)
    assert peak < 35e6
