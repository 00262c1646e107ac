"""Tokenising and packing against the tokenizer libraries."""

from __future__ import annotations

import os
import weakref

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barwatch.llm import byte_tokens, language, packing
from barwatch.llm.word_tokens import word_tokens
from barwatch.llm.worker_tools import kept_tool

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

RANKS = byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_tokens.RANKS))
CODEC = byte_tokens.ByteTokens(RANKS)
LIBRARY = tiktoken.Encoding("test", pat_str=byte_tokens.SPLIT, mergeable_ranks=RANKS, special_tokens={})
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
WORDS = Tokenizer.from_file(VOCABULARY)
TEXTS = st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("ab eorst'\n  \x1cÉßİΣ.,!1")), max_size=80)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_byte_tokens_equal_the_library_and_decode_back(text):
    ids = CODEC.encode(text)
    assert list(ids) == LIBRARY.encode_ordinary(text)
    assert CODEC.decode(ids) == text == "".join(CODEC.decode_stream(ids))


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_word_tokens_equal_the_library(text):
    assert np.frombuffer(word_tokens(VOCABULARY).encode(text), "<u4").tolist() == WORDS.encode(text, add_special_tokens=False).ids


def test_a_cut_character_decodes_to_a_replacement():
    ids = CODEC.encode("🙂")
    assert "".join(CODEC.decode_stream(ids[:1])) == "�"


def test_packed_pieces_fill_sequences_without_gaps(docs, rows, no_docs):
    placed = packing.pack_documents(docs, VOCABULARY, capacity=256, open_sequences=8, with_ids=True).toPandas()
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 256
    texts = {r[0]: r[1] or "" for r in rows}
    for doc_id, pieces in placed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces["ids"]), "<u4").tolist()
        assert ids == WORDS.encode(texts[doc_id], add_special_tokens=False).ids + [packing.END_TOKEN]
    assert placed["doc_id"].nunique() == len(rows)
    assert packing.pack_documents(no_docs, VOCABULARY).count() == 0


def test_the_fullest_bin_closes_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n)[0] for n in (4, 7, 6, 9, 3)] == [0, 1, 0, 2, 1]
    # Bins 2, 3 and 4 would be open now; 2 had the least room left.
    assert [bins.place(n)[0] for n in (8, 5, 1)] == [3, 4, 3]


def test_a_worker_keeps_only_the_tool_it_used_last():
    words = weakref.ref(word_tokens(VOCABULARY))
    assert word_tokens(VOCABULARY) is words()
    field = language.fit(["ka lo mi"] * 9 + ["schu gret"] * 9, ["aa"] * 9 + ["bb"] * 9)
    kept_tool("labeller", lambda: language.Labeller(field))
    assert words() is None
