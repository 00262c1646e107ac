"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` with the columns of the documents
table, works on everything that the stage before kept, and returns the same
columns; the last returns the place of each document in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.llm import jaccard, language, line_dedup, packing, quality
from barwatch.llm.tables import keep, read_table, repeats

#: Near duplicates share this percentage of their five-word shingles.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def _with_text(rows: DataFrame, columns: list[str], text: str) -> DataFrame:
    """Documents with a new text, and its length where the table has one."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return rows.select(*[new[c].alias(c) if c in new else F.col(c) for c in columns])


def _apart(docs: DataFrame, *names: str) -> DataFrame:
    """Documents whose own columns of these names are set aside, so that a stage can use the names."""
    return docs.withColumnsRenamed({c: f"given {c}" for c in names if c in docs.columns})


def _as_given(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' own columns, those set aside among them."""
    return rows.select(*[F.col(f"`given {c}`").alias(c) if f"given {c}" in rows.columns else F.col(c) for c in columns])


def _by_row(docs: DataFrame) -> DataFrame:
    """Documents with a ``doc_id`` that no two rows share, in the order of the given one, which is set aside.

    Identifiers that are unique serve as they are; otherwise rows are numbered.
    """
    if not repeats(docs, "doc_id"):
        return docs.withColumn("given doc_id", F.col("doc_id"))
    rows = _apart(docs, "doc_id").orderBy(F.asc_nulls_last("given doc_id"))
    return keep(rows.withColumn("doc_id", F.monotonically_increasing_id()), "numbered-documents")


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are too short, repetitive or mostly failing lines."""
    judged = quality.clean_lines(docs).filter("kept").select("document.*", "clean_text")
    return _with_text(judged, docs.columns, "clean_text")


def language_id(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose most likely language holds less than half of the words.

    Those of which no language can be told stay; without a labelled document, that is all.
    """
    field = language.train(docs, F.lit(True))
    rows = _apart(docs, "lang_pred", "score")
    found = language.predict(rows, field, rows.columns)
    mixed = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") < language.MIN_SHARE)
    return _as_given(found.filter(~mixed), docs.columns)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that earlier documents hold, and documents of which nothing else is left.

    What is left of a document may be the only copy of a passage that later ones have lost, so it stays however short.
    """
    rows = _by_row(_apart(docs, "n_lines", "n_removed"))
    left = line_dedup.remove_repeats(rows, rows.columns)
    left = left.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_lines")))
    return _with_text(_as_given(left, docs.columns), docs.columns, "text")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, also where rows share an identifier."""
    rows = _by_row(docs)
    groups = jaccard.similar_documents(rows, NEAR_WORDS, NEAR_PERCENT)
    later = groups.filter("doc_id <> component_id").select("doc_id")
    return _as_given(rows.join(later, "doc_id", "left_anti"), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents that are left in sequences of at most 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("line dedup", repeated_lines),
    ("near duplicates", near_duplicates),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is stored before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
