"""Vectorized 64-bit hashing of words and word n-grams, without a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarbook.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64, make_salts

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of the UTF-8 bytes of non-null texts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return RaggedArray(
        np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
    )


def normalize_texts(texts: pa.Array, char_classes: str) -> pa.Array:
    """Lowercase texts and replace runs of characters outside the regex ``char_classes`` with a space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), f"[^{char_classes} ]+", " ")


def find_word_spans(data: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's word start offsets in ``data.values``, and the word lengths in bytes.

    Words are delimited by ASCII whitespace: the space and the controls from tab to carriage return.
    """
    is_word_byte = (data.values != 0x20) & ((data.values < 0x09) | (data.values > 0x0D))
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[data.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return RaggedArray(starts, np.searchsorted(starts, data.offsets)), lengths


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans of bytes, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + make_salts(lengths)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunks = RaggedArray.of_lengths(
        np.repeat(long_spans, n_extra_chunks), n_extra_chunks
    )
    chunk_offsets = 8 * (chunks.positions + 1)
    byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[chunks.values] - chunk_offsets, 8)]
    chunk_data = uint64_view[starts[chunks.values] + chunk_offsets] & byte_masks
    hashes[long_spans] += chunks.with_values(
        mix64(mix64(chunk_data) + make_salts(chunk_offsets))
    ).sums()
    return mix64(hashes)


def word_hashes(texts: pa.Array) -> RaggedArray:
    """Return the hash of every word in each text, in order."""
    data = utf8_bytes(texts)
    starts, lengths = find_word_spans(data)
    return starts.with_values(hash_spans(data.values, starts.values, lengths))


def hash_word_ngrams(words: RaggedArray, n: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the hash of the n-gram starting at each word, and a mask of those with all ``n`` words."""
    hashes = np.zeros(len(words.values), np.uint64)
    for shifted_hashes in words.neighbours(range(n)):
        hashes *= GOLDEN_GAMMA
        hashes += shifted_hashes
    is_complete = words.positions + n <= np.repeat(words.lengths, words.lengths)
    return words.with_values(mix64(hashes)), is_complete
