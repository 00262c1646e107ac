"""Small made-up documents for the text operators, odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, size int, row int, n int"


def sentence(rng: random.Random, syllables: str, words: int = 9) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def made_up_documents() -> list[tuple]:
    """Two invented languages, copies, near copies, a shared passage, and texts with nothing to work on."""
    rng = random.Random(4)
    speech = {"aa": "ka lo mi ru ta ne", "bb": "schu gret pfon wix zorg"}
    texts = []
    for i in range(60):
        lang = "aa" if i % 3 else "bb"
        texts.append((lang, "\n".join(sentence(rng, speech[lang]) for _ in range(rng.randint(6, 20)))))
    passage = " ".join(sentence(rng, speech["aa"]) for _ in range(8))
    texts += [texts[0]] * 4
    texts += [("aa", texts[1][1] + "\n" + sentence(rng, speech["aa"], 4)), ("aa", texts[2][1] + "\n" + passage), ("aa", texts[4][1] + "\n" + passage)]
    texts += [("aa", None), ("aa", ""), ("aa", " \n\t "), (None, "Ka lo."), ("bb", "12 34 !?"), ("bb", "é🙂 " * 30), ("aa", "ka lo mi " * 3000)]
    return [(i, text, lang, "hot" if i % 2 else None, "x", 1, 2, 3) for i, (lang, text) in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return made_up_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
