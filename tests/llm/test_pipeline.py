"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

import corpus_pipeline
from barwatch.llm.tables import keep


def passage(rng: random.Random, n: int) -> str:
    return " ".join(" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(9)) + "." for _ in range(n))


def test_documents_without_any_language_label_pass(spark):
    unlabelled = spark.createDataFrame([(i, f"Ka lo mi ru ta {i}.", None) for i in range(5)], "doc_id long, text string, lang string")
    assert corpus_pipeline.language_id(spark, unlabelled, "").count() == 5


def test_a_passage_stays_in_its_first_document_however_little_is_left_of_it(spark):
    rng = random.Random(1)
    long, short = passage(rng, 20), passage(rng, 4)
    data = [(1, long), (2, f"{long} {short}"), (3, f"{passage(rng, 20)} {short}"), (4, long)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.repeated_lines(spark, docs, "").collect()}
    assert got.keys() == {1, 2, 3} and got[2] == short and short not in got[3]


def test_rows_that_share_an_identifier_are_told_apart(spark):
    rng = random.Random(2)
    first, other = passage(rng, 20), passage(rng, 20)
    near = first + " One more."
    data = [(1, first), (1, first), (2, other), (2, near), (None, near)]
    docs = spark.createDataFrame(data, "doc_id long, text string")
    assert sorted(corpus_pipeline.near_duplicates(spark, docs, "").collect()) == [(1, first), (2, other)]
    left = corpus_pipeline.repeated_lines(spark, docs, "").collect()
    assert sum(r["text"].count(first) for r in left) == 1 and (2, other) in left


def test_stages_keep_columns_that_share_a_name_with_their_own(spark):
    rng = random.Random(6)
    rows = [(i, passage(rng, 12), "aa", f"s{i}", f"p{i}", f"l{i}", f"r{i}", f"d{i}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, lang_pred string, n_lines string, n_removed string, document string")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        assert sorted(tuple(r) for r in stage(spark, docs, "").collect()) == rows, name


def test_the_whole_pipeline_places_what_is_left(spark, docs, tokenizers_dir, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizers_dir)
    rng = random.Random(7)
    lines = lambda: "\n".join(passage(rng, 1).capitalize() for _ in range(12))
    first = lines()
    texts = [first, first, lines(), lines(), None, "", "one two"]
    rows = spark.createDataFrame([(i, t, "en", 1.5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score double")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(placed["doc_id"]) == [0, 2, 3]
    assert placed["length"].sum() > 300


def test_a_stored_step_leaves_no_shuffled_rows_behind(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {b for b in disk.getAllBlocks().mkString(" ").split() if b.startswith("shuffle_")}
    before = files()
    stored = keep(spark.range(1000).groupBy(F.col("id") % 7).count(), "counted")
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not files() - before
    assert stored.agg(F.sum("count")).first()[0] == 1000
