"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams. The out-of-place distance from a document to a
language is the sum of the rank differences between their profiles. An n-gram missing from the
language's profile incurs a penalty equal to the profile size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, row_number

from cellarbook.llm.arrays import mix64
from cellarbook.llm.batches import (
    COUNT_BUFFER_SIZE,
    Batches,
    map_text_features,
    map_batches,
    text_column,
    split_text_batches,
)
from cellarbook.llm.words import normalize_texts

UNDETERMINED = "und"

# Every task holds all profiles in memory, so label columns with higher cardinality are rejected.
MAX_LANGUAGES = 256

# Top-k runs per bucket first, so no single task has to rank all of a language's n-grams.
_TOP_K_BUCKETS = 16


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the rank of n-gram hash ``grams[i]`` in ``languages[j]``, or -1 if absent."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    longest_gram: int

    def identify(self, texts: pa.Array) -> list[pa.Array]:
        """Return the predicted language and score for each text."""
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        predictions = [
            (
                self._nearest(grams)
                if has_letter and self.languages
                else (UNDETERMINED, 0.0)
            )
            for has_letter, grams in zip(
                letter_mask, hash_char_ngrams(texts, self.longest_gram)
            )
        ]
        return [pa.array(column) for column in zip(*predictions)]

    def _nearest(self, gram_hashes: np.ndarray) -> tuple[str, float]:
        grams, counts = np.unique(gram_hashes, return_counts=True)
        top_keys = np.sort((-counts << 32) | np.arange(len(grams)))[: self.size]
        profile = grams[top_keys & 0xFFFFFFFF]
        gram_idx = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[gram_idx]
        in_profile = (self.grams[gram_idx] == profile)[:, None] & (ranks >= 0)
        out_of_place = np.abs(ranks - np.arange(len(profile))[:, None])
        distances = np.where(in_profile, out_of_place, self.size).sum(axis=0)
        best = int(distances.argmin())
        return self.languages[best], 1 - distances[best] / (len(profile) * self.size)


def train_language_profiles(
    labelled: DataFrame, size: int = 800, longest_gram: int = 4
) -> LanguageProfiles:
    """Build a profile of the top ``size`` n-grams per language from all ``(text, lang)`` rows.

    Rows with a null ``lang`` or no letters are ignored, duplicate rows are counted each time, and
    ties are broken by n-gram hash. Empty input produces no languages.
    """
    rows = labelled.filter(isnotnull("lang")).select(
        col("lang").cast("string"), text_column()
    )
    schema = "lang string, gram bigint, count bigint"
    partial_counts = map_batches(rows, partial(_count_ngrams, longest_gram), schema)
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ranked = _top_k_per_group(
        _top_k_per_group(counts, size, "lang", col("gram") % _TOP_K_BUCKETS),
        size,
        "lang",
    )
    top_grams = ranked.orderBy("rank").limit(MAX_LANGUAGES * size + 1).toArrow()

    languages, lang_idx = np.unique(top_grams["lang"].to_numpy(), return_inverse=True)
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    grams, gram_idx = np.unique(
        top_grams["gram"].to_numpy().astype(np.uint32), return_inverse=True
    )
    ranks = np.full((len(grams), len(languages)), -1, np.int16)
    ranks[gram_idx, lang_idx] = top_grams["rank"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), grams, ranks, size, longest_gram)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, ``lang_pred`` and ``score`` for each row, including duplicates.

    The score is ``1 - distance / max_distance``. Texts that are null or contain no letters get
    ``und`` with score 0, as do all texts if ``profiles`` has no languages. Ties are broken by
    language name. Texts are not truncated, and no shuffle is needed.
    """
    return map_text_features(
        docs, profiles.identify, "lang_pred string, score double", carry
    )


def hash_char_ngrams(texts: pa.Array, longest: int) -> Iterator[np.ndarray]:
    """Yield each text's 32-bit hashes of all character n-grams of length 1 to ``longest``.

    Texts are first normalized to lowercase, letter-only words, with a single space around each.
    """
    for normalized in normalize_texts(texts, r"\pL\pM").to_pylist():
        code_points = np.frombuffer(f" {normalized} ".encode("utf-32-le"), "<u4")
        is_letter = code_points != 0x20
        keep_mask = np.append(is_letter.any(), is_letter[1:] | is_letter[:-1])
        hashes_by_order = [
            mix64(code_points[keep_mask].astype(np.uint64)).astype(np.uint32)
        ]
        for offset in range(1, longest):
            hashes_by_order.append(
                hashes_by_order[-1][:-1] * np.uint32(0x9E3779B1)
                + hashes_by_order[0][offset:]
            )
        yield np.concatenate(hashes_by_order)


def _top_k_per_group(counts: DataFrame, k: int, *group_cols: Column | str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("count"), "gram")
    )
    return counts.withColumn("rank", rank).filter(col("rank") <= k)


def _count_ngrams(longest: int, batches: Batches) -> Batches:
    grams_by_language = defaultdict(list)
    n_buffered = 0
    for batch in split_text_batches(batches):
        languages = batch["lang"].to_pylist()
        for language, grams in zip(languages, hash_char_ngrams(batch["text"], longest)):
            grams_by_language[language].append(grams)
            n_buffered += len(grams)
        if n_buffered >= COUNT_BUFFER_SIZE:
            yield from _emit_ngram_counts(grams_by_language)
            grams_by_language = defaultdict(list)
            n_buffered = 0
    yield from _emit_ngram_counts(grams_by_language)


def _emit_ngram_counts(grams_by_language: dict[str, list[np.ndarray]]) -> Batches:
    for language, gram_arrays in grams_by_language.items():
        grams, counts = np.unique(np.concatenate(gram_arrays), return_counts=True)
        languages = pa.repeat(language, len(grams))
        yield pa.record_batch(
            {"lang": languages, "gram": grams.astype(np.int64), "count": counts}
        )
