"""Check line deduplication against a Python reference across partition and batch boundaries."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cellarbook.llm.line_dedup import (
    LineDedupConfig,
    build_keep_bitmaps,
    remove_repeated_lines,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.support import assert_same_rows, settings

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": 23,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
}


def brute_force_dedup(rows, config):
    def normalize(line):
        return line.encode().strip().lower()

    occurrences_by_line = defaultdict(set)
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            if normalize(line) and doc_id is not None:
                occurrences_by_line[normalize(line)].add((doc_id, position))
    dropped = set()
    for occurrences in occurrences_by_line.values():
        if len({doc_id for doc_id, _ in occurrences}) >= config.min_documents:
            dropped.update(sorted(occurrences)[config.keep_first :])
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize(
    "rule",
    [
        LineDedupConfig(),
        LineDedupConfig(3, keep_first=False),
        LineDedupConfig(10),
        LineDedupConfig(40, False),
    ],
    ids=str,
)
def test_frequent_rare_and_edge_case_lines_match_brute_force(spark, rule):
    rng = random.Random(1)
    line_pool = [f"line {int(rng.paretovariate(0.5))}" for _ in range(500)]
    line_pool += ["", " ", " LINE 1\t\r", "Line 2", "É", "é", "\xa0é"] * 8
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))) for _ in range(80)
    ]
    rows = [*enumerate(texts), *[(20, texts[20])] * 12, (None, "line 1\nline 1")]
    with settings(spark, MANY_PARTITIONS_CONF):
        cleaned = remove_repeated_lines(make_documents(spark, rows), rule)
    result = cleaned.select("doc_id", "text", "n_lines", "n_dropped")
    assert_same_rows(result, brute_force_dedup(rows, rule))
    assert cleaned.select("flips", "row", "kept").first() == ("clash",) * 3


def test_bitmap_is_compact_for_long_document(spark):
    docs = make_documents(spark, [(1, "a\n" * 100_000 + "b"), (2, "c")])
    assert build_keep_bitmaps(docs).collect() == [(1, [1, 100_000])]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()
