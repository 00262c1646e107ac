"""Find licence notices by how well known wording helps to compress them.

Sentences that use the vocabulary or a short name of licences are candidates. A
licence whose wording lacks part of the name or version in a sentence is not the
one it declares. With the wording of each other licence as a raw dictionary, the
sentence is compressed once more; the more that saves, the more of the sentence it
holds. The licences that save most are then compared word by word; the one with
the fewest words of its own wins, if they are few enough. So a licence that is not
known gives no row, rather than the name of a similar one.

One row is returned for each licence and document, with the sentence that fits
best. Null and empty texts, and texts without a notice, give no row. Repeated
rows are scanned each for itself, and columns other than ``doc_id`` and ``text``
are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwatch.config import prepare_session
from barwatch.llm.license_texts import TEMPLATES
from barwatch.llm.tables import read_table

#: Licences compared word by word, and the share of a notice's words that may differ from the winner's.
FINALISTS = 3
MAX_DIFFERENT = 0.2
#: A dictionary must save this share of the compressed size for its licence to be a finalist.
MIN_SAVED = 0.25

_VOCABULARY = r"(?i)licen[cs]e|copyright|rights reserved|warrant(y|ies)|permission|redistribut|public domain|\bCC[ -](BY|0)"
_VOCABULARY += r"|\b[AL]?GPL|\b[ME]PL\b|\bBSD\b|\bApache[ -]\d|\bCC0|Creative Commons"
_SENTENCES = r"\n|(?<=[.!?;])[\x20\t]+"
_WORDS = re.compile(r"[\w][\w.-]*\w|\w").findall
#: Where a notice names its licence: capitalised words before "License", versions, and short names.
_NAMED = re.compile(
    r"(?:\b[A-Z0-9][\w.+-]*,?\s+)+(?=(?i:licen[cs]e)\b)"
    r"|(?i:\b(?:version|v\.?|licen[cs]e,?)\s*\d[\d.]*)"
    r"|(?i:\b(?:[AL]?GPL|[ME]PL|BSD|Apache|CC[ -]BY|CC[ -]?0)[\w.-]*(?:[ ,]+v?\d[\w.-]*)?)"
    r"|(?i:\bAttribution[\w-]*(?:\s+\d[\d.]*)?)"
)
#: Capitalised at the beginning of a sentence or in a heading, these are no part of a name.
_NO_NAMES = frozenset("a an the this is are of under in see read your our licensed released work software program code project version v license licence".split())


def _plain(word: str) -> str:
    """A word as it is compared in names: v3.0 and 3 are the same version."""
    return re.sub(r"^v\.?(?=\d)|(?<=\d)\.0$", "", word.lower())


def name_words(block: str) -> set[str]:
    """The words of a notice that are part of a licence's name or version."""
    return {_plain(w) for m in _NAMED.finditer(block) for w in _WORDS(m[0])} - _NO_NAMES


class Templates:
    """Known wordings, ready to serve as dictionaries."""

    def __init__(self, texts: Mapping[str, str]):
        self._plain = self._compressor()
        self._with = {}
        self._words = {}
        self._plain_words = {}
        for name, text in texts.items():
            text = " ".join(text.split())
            raw = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self._with[name] = self._compressor(raw)
            self._words[name] = _WORDS(text.lower())
            self._plain_words[name] = {_plain(w) for w in self._words[name]}
        self.best = lru_cache(1 << 16)(self._best)

    @staticmethod
    def _compressor(dictionary=None) -> zstandard.ZstdCompressor:
        bare = zstandard.ZstdCompressionParameters.from_level(
            19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False, write_dict_id=False
        )
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=bare)

    def savings(self, block: str) -> list[tuple[float, str]]:
        """How much of the block's compressed size each wording that has its name words saves, most first."""
        data, named = block.encode(), name_words(block)
        alone = len(self._plain.compress(data))
        saved = [(1 - len(c.compress(data)) / alone, name) for name, c in self._with.items() if named <= self._plain_words[name]]
        return sorted(saved, key=lambda s: (-s[0], s[1]))

    def different_words(self, block: str, name: str) -> int:
        """How many words of the block are not in the licence's wording in the same order."""
        words = _WORDS(block.lower())
        matcher = SequenceMatcher(None, words, self._words[name], autojunk=False)
        # Wording counts where it runs on for two words at least; scattered single words prove nothing.
        least = min(2, len(words))
        return len(words) - sum(m.size for m in matcher.get_matching_blocks() if m.size >= least)

    def _best(self, block: str) -> tuple[str, float, int] | None:
        """The licence that a block declares, what it saves and how many words differ."""
        n = len(_WORDS(block))
        finalists = [(self.different_words(block, name), -saved, name) for saved, name in self.savings(block)[:FINALISTS] if saved >= MIN_SAVED]
        if not n or not finalists or min(finalists)[0] > MAX_DIFFERENT * n:
            return None
        different, saved, name = min(finalists)
        return name, -saved, different


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """``doc_id``, ``license``, the ``notice`` found, the share ``saved`` and the ``different_words``."""
    prepare_session(docs.sparkSession)
    text = F.col("text").cast("string")
    sentences = F.filter(F.split(text, _SENTENCES), lambda s: s.rlike(_VOCABULARY))
    candidates = docs.select(F.col("doc_id").cast("long"), text.alias("text")).filter(F.col("text").rlike(_VOCABULARY))
    candidates = candidates.select("doc_id", F.array_distinct(sentences).alias("blocks"))

    def run(batches):
        known = Templates(templates)
        for batch in batches:
            rows = []
            for doc_id, blocks in zip(batch["doc_id"], batch["blocks"]):
                found = {}
                for block in blocks:
                    if best := known.best(block):
                        name, saved, different = best
                        found[name] = min(found.get(name, (different, -saved, block)), (different, -saved, block))
                rows += [(doc_id, name, block, -saved, different) for name, (different, saved, block) in found.items()]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "notice", "saved", "different_words"])

    return candidates.mapInPandas(run, "doc_id long, license string, notice string, saved double, different_words long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence and rights notices in the corpus."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
