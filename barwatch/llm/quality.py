"""Line-first cleaning: drop failing lines, then documents that lose too much of their text.

A line fails when it

* does not end in sentence punctuation,
* consists of punctuation to more than a fifth,
* is navigation: a few words set apart by separators, or a menu phrase, or
* carries boilerplate such as a cookie notice.

Lines without a word are neither judged nor kept. A document is rejected when
its failed lines hold more than half of its characters. It is also rejected on
its word counts: fewer than 50 words, or more than half of all words in
three-word windows that the text repeats.

A null text counts as empty and is rejected, repeated rows are judged each for
itself, and an empty table gives no rows. All work is done by built-in
functions on one row at a time, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.llm.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_LOST_SHARE = 0.5
MAX_PUNCTUATION_SHARE = 0.2

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"
_SENTENCE_END = r"""[.!?…。！？:;]["'”’»)\]]*[\x20\x09-\x0D]*$"""
_MENU = (
    r"(?i)^[\x20\x09-\x0D]*(home|menu|log ?in|sign (in|up)|next( page)?|previous( page)?|read more|click here|"
    r"subscribe( now)?|share( this)?|back to top|skip to content|search|contact( us)?|about( us)?)[.!»>\x20\x09-\x0D]*$"
)
_SEPARATED = r"^([^|›»·•]{0,30}[|›»·•]){2,}[^|›»·•]{0,30}$"
_BOILERPLATE = (
    r"(?i)all rights reserved|lorem ipsum|(uses?|accept) cookies|cookie (policy|settings)|privacy policy|terms of (use|service)|"
    r"(enable|requires?) javascript|unsubscribe"
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def line_passes(line: Column) -> Column:
    """Whether a line reads like running text."""
    visible = F.length(F.regexp_replace(line, _SPACE, ""))
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+", ""))
    return (
        line.rlike(_SENTENCE_END)
        & (marks <= visible * MAX_PUNCTUATION_SHARE)
        & ~line.rlike(_MENU)
        & ~line.rlike(_SEPARATED)
        & ~line.rlike(_BOILERPLATE)
    )


def repeated_words(words: Column) -> Column:
    """How many words stand in three-word windows found twice or more in the text."""
    last = F.size(words) - 2

    def covered(windows: Column) -> Column:
        def count(ordered: Column) -> Column:
            same = F.filter(
                ordered,
                lambda w, i: w["h"].eqNullSafe(F.get(ordered, i + 1)["h"]) | w["h"].eqNullSafe(F.get(ordered, i - 1)["h"]),
            )
            start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("at"))
            # Each repeated window adds its three words less those that the window before it covers.
            return F.aggregate(
                F.sort_array(F.transform(same, lambda w: w["i"])),
                start,
                lambda sum_, at: F.struct((sum_["n"] + F.least(F.lit(3), at - sum_["at"])).alias("n"), at.alias("at")),
                lambda sum_: sum_["n"],
            )

        repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        placed = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(repeats, _let(F.sort_array(placed), count)).otherwise(0)

    def hashes(hashed: Column) -> Column:
        return F.transform(
            F.slice(hashed, 1, last), lambda h, i: F.xxhash64(h, F.get(hashed, i + 1), F.get(hashed, i + 2))
        )

    windows = _let(F.transform(words, lambda w: F.xxhash64(w)), hashes)
    return F.when(last > 0, _let(windows, covered)).otherwise(0)


def clean_lines(docs: DataFrame) -> DataFrame:
    """Judge each document; returns ``doc_id``, its counts, ``clean_text`` and the verdict ``kept``.

    The input row comes along whole as ``document``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.struct("*").alias("document"))
    rows = rows.select(
        "document",
        "doc_id",
        "text",
        F.filter(F.split("text", f"{_SPACE}+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    rows = rows.select(
        "document",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.length(F.array_join("lines", "")).alias("judged_chars"),
        F.filter("lines", line_passes).alias("good_lines"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    good_chars = F.length(F.array_join("good_lines", ""))
    return rows.withColumn("base_failed", failed).select(
        "document",
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~failed & (good_chars >= (1 - MAX_LOST_SHARE) * F.col("judged_chars"))).alias("kept"),
        F.array_join("good_lines", "\n").alias("clean_text"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document and whether line-first cleaning keeps it."""
    return clean_lines(read_table(spark, tables_dir, "documents")).drop("clean_text", "document")
