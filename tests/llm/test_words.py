"""Tests for array helpers, word hashes and cached encoding against reference implementations."""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from cellarbook.llm.arrays import slice_by_size
from cellarbook.llm.encoding import CachingTokenizer, resolve_tokenizer_path
from cellarbook.llm.tiles import label_local_components
from cellarbook.llm.words import word_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, brute_force_components

TEXT_FRAGMENTS = [
    *"aB7.' \n\t\x00\x1c\x85\xa0  　́é—Σ中🍇",
    "  ",
    " the",
    "'ll",
    "abcdefgh",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@hypothesis_settings
@given(texts)
def test_hashes_are_equal_iff_words_are_equal(batch):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in batch]
    hashes = word_hashes(pa.array(["skipped", *batch])[1:])
    assert hashes.lengths.tolist() == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@cache
def tokenizers(name: str) -> tuple[Tokenizer, CachingTokenizer]:
    """Return an uncached tokenizer and one with a cache small enough to overflow repeatedly."""
    uncached = Tokenizer.from_file(resolve_tokenizer_path(name))
    return uncached, CachingTokenizer(uncached, cache_bytes=2000)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@hypothesis_settings
@given(batch=texts | st.just(EDGE_CASE_TEXTS[1:]))
def test_per_word_encoding_matches_full_text_encoding(name, batch):
    uncached, cached = tokenizers(name)
    expected = [uncached.encode(text, add_special_tokens=False).ids for text in batch]
    assert cached.by_words
    assert [
        ids.tolist() for ids in cached.encode(pa.array(batch, pa.string()))
    ] == expected


def test_cross_word_merges_fall_back_to_full_text_encoding():
    tokenizer = CachingTokenizer(
        Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    )
    assert not tokenizer.by_words
    assert tokenizer.encode(pa.array(["e e"])).values.tolist() == [2, 0]


def test_slices_cover_all_rows_and_isolate_oversized_row():
    sizes = np.array([0, 4, 6, 25, 1, 9, 1])
    slices = [sizes[rows].tolist() for rows in slice_by_size(sizes, 10)]
    assert slices == [[0, 4, 6], [25], [1, 9], [1]]


@hypothesis_settings
@given(st.sets(st.tuples(st.integers(0, 14), st.integers(0, 14))))
def test_local_components_are_labeled_by_min_row_index(edges):
    src, dst = np.array(list(edges), np.int64).reshape(-1, 2).T
    expected = brute_force_components(
        range(15), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert label_local_components(15, src, dst).tolist() == list(expected.values())
