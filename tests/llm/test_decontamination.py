"""Check greedy string tiling and the recall of the seed join against a brute-force search."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cellarbook.llm import decontamination, queries
from cellarbook.llm.decontamination import (
    ContaminationConfig,
    find_contamination,
    flag_contaminated,
)
from cellarbook.llm.string_tiling import find_greedy_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_table


def make_benchmark(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "item_id bigint, text string")
    )


def brute_force_tiles(pattern, text, min_match):
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        best = (0, 0, 0)
        for i in range(len(pattern)):
            for j in range(len(text)):
                length = 0
                while (
                    pattern[i + length] is not None
                    and pattern[i + length] == text[j + length]
                ):
                    length += 1
                best = (i, j, length) if length > best[2] else best
        i, j, length = best
        if length < min_match:
            return tiles
        pattern[i : i + length] = text[j : j + length] = [None] * length
        tiles.append(best)


word_sequences = st.lists(
    st.sampled_from([0, 0, 1, 1, 2, -(2**63), 2**61 - 1, None]), max_size=30
)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(word_sequences, word_sequences, st.integers(1, 3))
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_match):
    assert find_greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_flags_copied_reordered_edited_and_partial_matches_only(spark):
    rng = random.Random(1)
    item = [f"wörd{n}" for n in range(40)]

    def with_filler(*passages, length=30):
        return " ".join(
            f"{random_text(rng, length)} {' '.join(passage)}" for passage in passages
        )

    contaminated = {
        100: with_filler(item, length=100_000),
        101: with_filler(item[30:], item[20:30], item[:20]),
        102: with_filler([f"“{word.upper()}”," for word in item]),
        103: with_filler([word if n % 10 else "edit" for n, word in enumerate(item)]),
        104: with_filler(item[:20]),
    }
    clean = {200: with_filler(item[:19], item[:19]), 201: with_filler(item[::-1])}
    clean.update(enumerate(EDGE_CASE_TEXTS))
    docs = make_documents(
        spark,
        [
            *contaminated.items(),
            *clean.items(),
            (101, contaminated[101]),
            (None, contaminated[101]),
        ],
    )
    items = [(n, " ".join(item)) for n in (51, 50, 50)] + [
        (None, "never seen in any text")
    ]
    matches = find_contamination(
        docs, make_benchmark(spark, [*items, *enumerate(EDGE_CASE_TEXTS[:6])])
    )

    coverage = {100: 1.0, 101: 1.0, 102: 1.0, 103: 0.9, 104: 0.5}
    expected = [(n, True, 2, coverage[n], 50) for n in contaminated]
    expected += [(n, False, 0, 0.0, None) for n in clean]
    assert_same_rows(flag_contaminated(docs, matches), expected)
    assert matches.filter("doc_id = 101").first().tiles == [
        (0, 110, 20),
        (20, 70, 10),
        (30, 30, 10),
    ]


def test_no_false_negatives_with_common_phrases_and_saturated_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 128)
    rng = random.Random(2)
    config = ContaminationConfig(min_match=3, percent=60)
    items, texts = (
        [
            rng.choices(range(6), [9, 5, 3, 1, 1, 1], k=rng.randint(2, max_length))
            for _ in range(40)
        ]
        for max_length in (15, 40)
    )
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            covered = sum(tile[2] for tile in brute_force_tiles(item, text, 3))
            expected += [(doc_id, item_id, covered / len(item))] * (
                100 * covered >= 60 * len(item)
            )
    items, texts = (
        list(enumerate(map(str, sequences))) for sequences in (items, texts)
    )
    matches = find_contamination(
        make_documents(spark, texts), make_benchmark(spark, items), config
    )
    assert len(expected) > 50
    assert_same_rows(matches.drop("tiles"), expected)


def test_empty_corpus_or_benchmark_returns_no_matches(spark):
    rows = [(1, "one two three four five")]
    assert find_contamination(
        make_documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()
    assert find_contamination(
        make_documents(spark, rows), make_benchmark(spark, [])
    ).isEmpty()


def test_sample_corpus_flags_match_ngram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[n : n + 10]) for n in range(len(words) - 9)}

    benchmark_ngrams = set().union(
        *[extract_ngrams(text) for _, text in read_table(sample_dir, "benchmark")]
    )
    rows = read_table(sample_dir, "documents")
    expected = [
        (row[0], bool(benchmark_ngrams & extract_ngrams(row[1]))) for row in rows
    ]
    flagged = queries.contaminated_documents(spark, sample_dir).select(
        "doc_id", "contaminated"
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(flagged, expected)
