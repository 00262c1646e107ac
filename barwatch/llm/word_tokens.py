"""Token ids of whole texts by a word-level BPE vocabulary, with a memory of words already met.

The vocabulary never joins text across white space, so a text's ids are the ids
of its white-space-separated chunks, one after the other. Chunks repeat, and
looking one up costs a fraction of encoding it.
"""

from __future__ import annotations

import os

import regex

from barwatch.llm.worker_tools import kept_tool

MAX_REMEMBERED = 1_000_000
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
_LATIN = regex.compile("[!-~¡-ɏ]+").fullmatch
#: White space to Python's ``split`` but ordinary characters to the vocabulary's own pattern.
_SEPARATORS = regex.compile("[\x1c-\x1f]").search


class WordTokens:
    """Encodes texts to little-endian unsigned 32-bit ids, exactly as the vocabulary file defines them."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_file(vocabulary).encode
        self._pieces = _Memory(self._ids)
        self._chunks = _Memory(self._chunk)

    def _ids(self, text: str) -> bytes:
        ids = self._encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def _chunk(self, chunk: str) -> bytes:
        # Latin letters and ASCII need no normalising but lower case, so words with and without
        # punctuation or capitals share their pieces.
        if _LATIN(chunk) and "<|" not in chunk:
            return b"".join(map(self._pieces.__getitem__, _PIECES(chunk.lower())))
        return self._ids(chunk)

    def encode(self, text: str) -> bytes:
        if _SEPARATORS(text):
            return self._ids(text)
        return b"".join(map(self._chunks.__getitem__, text.split()))


class _Memory(dict):
    """Remembers the results of a function; starts afresh when it holds too many."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= MAX_REMEMBERED:
            self.clear()
        self[key] = value
        return value


def word_tokens(vocabulary: str) -> WordTokens:
    """The encoder of a vocabulary file, which a Python worker keeps until it needs another tool."""
    return kept_tool(("word tokens", vocabulary), lambda: WordTokens(vocabulary))
