"""Encode text to token ids with a ``tokenizers`` file, caching each distinct word per worker."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cellarbook.llm.arrays import RaggedArray
from cellarbook.llm.words import utf8_bytes

# Bytes of text to encode per batch. Every call scans the word cache, so avoid much smaller batches.
ENCODE_BATCH_BYTES = 4 << 20

# Per-worker memory limit for cached words and their token ids.
MAX_CACHE_BYTES = 48 << 20

_WORDS_PER_CALL = 4096
_CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})

# Synthetic text covering the word boundary cases that tokenizers handle differently.
_BOUNDARY_PROBE = (
    "It's one of the  most\n used , in a 12 34 \t (Ünï é ́x) ΟΣ 中 文 'll . "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer for use on executors. Its file only needs to exist on the driver."""

    definition: Broadcast[str]
    end_id: int
    id_limit: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> Encoder:
        tokenizer = Tokenizer.from_file(path)
        id_limit = max(end_id, *tokenizer.get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(tokenizer.to_str()), end_id, id_limit)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text in full and append ``end_id``, treating special tokens as plain text."""
        ids = _get_cached_tokenizer(self.definition.value).encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        pa.default_memory_pool().release_unused()
        return RaggedArray.of_lengths(terminated_ids, ids.lengths + 1)


@lru_cache(maxsize=1)
def _get_cached_tokenizer(tokenizer_json: str) -> CachingTokenizer:
    # A task has one core. Without this, every worker starts a thread per core, each with a heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingTokenizer(Tokenizer.from_str(tokenizer_json))


class CachingTokenizer:
    """Tokenizer wrapper that caches the token ids of previously seen words.

    Word-level caching is exact as long as no token spans a word and the whitespace after it. If a
    probe string shows otherwise, the wrapper falls back to encoding whole texts.
    """

    def __init__(
        self, tokenizer: Tokenizer, cache_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        self._tokenizer = tokenizer
        self._cache_bytes = cache_bytes
        self._parts: list[pa.RecordBatch] = []
        probe = pa.array([_BOUNDARY_PROBE])
        self.by_words = np.array_equal(
            self._by_words(probe).values, self._whole(probe).values
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._by_words(texts) if self.by_words else self._whole(texts)

    def _whole(self, texts: pa.Array) -> RaggedArray:
        values, lengths = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            chunk = (
                texts[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                chunk, add_special_tokens=False
            )
            lengths += map(len, encodings)
            values.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.uint32)
            )
        return RaggedArray.of_lengths(
            np.concatenate(values), np.array(lengths, np.int64)
        )

    def _by_words(self, texts: pa.Array) -> RaggedArray:
        words, word_offsets = _split_at_word_boundaries(utf8_bytes(texts))
        dict_encoded = words.dictionary_encode()
        ids = RaggedArray.from_arrow(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return RaggedArray(ids.values, ids.offsets[word_offsets])

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, encoding cache misses and caching them as a new batch."""
        cache = pa.Table.from_batches(self._parts, _CACHE_SCHEMA)
        match_indices = pc.index_in(cache["word"], value_set=unique_words)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_words)), hits)
        new_words = unique_words.take(misses)
        new_ids = self._whole(new_words).to_arrow()
        if len(misses):
            self._parts.append(
                pa.record_batch([new_words, new_ids], schema=_CACHE_SCHEMA)
            )
        # Frequent words tend to be seen first, so evict the newer half when the cache is full.
        while sum(part.nbytes for part in self._parts) > self._cache_bytes:
            del self._parts[len(self._parts) // 2 :]
        ids = pa.concat_arrays(
            [*cache["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.concatenate([hits, misses])))


def _split_at_word_boundaries(text_bytes: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Split before spaces that definitely end a word, returning words and per-text word offsets."""
    padded = np.concatenate([np.zeros(3, np.uint8), text_bytes.values])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    maybe_whitespace = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - np.uint8(0xE1) < 3)
    is_boundary = np.append((text_bytes.values == 0x20) & ~maybe_whitespace, True)
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [
        None,
        pa.array(boundaries, pa.int32()).buffers()[1],
        pa.py_buffer(text_bytes.values),
    ]
    words = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, text_bytes.offsets)
