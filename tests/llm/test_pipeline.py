"""Check that each pipeline stage removes exactly the bad documents injected for it."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import assert_same_rows, to_tuples

RNG = random.Random(1)
ITEM = random_text(RNG, 30)
FOOTER = random_text(RNG, 8)
CLEAN_DOCS = {n: random_text(RNG, 100) for n in range(12)}

# Documents that each of the first four stages should remove.
BAD_DOCS_BY_STAGE = [
    {20: None, 21: "12 34", 22: random_text(RNG, 50, "αβγδεζ")},
    {30: FOOTER.upper()},
    {40: CLEAN_DOCS[1], 41: f"{CLEAN_DOCS[2]} and more"},
    {50: f"{random_text(RNG, 100)} {ITEM}"},
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, f"{text}\n{FOOTER}", "aa" if n else None) for n, text in CLEAN_DOCS.items()
    ]
    rows += [row for bad_docs in BAD_DOCS_BY_STAGE for row in bad_docs.items()]
    make_documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    items = spark.createDataFrame([(1, ITEM), (2, None)], "item_id bigint, text string")
    items.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_filters_previous_stage_output(spark, folder, monkeypatch):
    inputs = []

    def spy_on(stage):
        return lambda spark, docs, sf_dir: inputs.append(to_tuples(docs)) or stage(
            spark, docs, sf_dir
        )

    stages = [(name, spy_on(stage)) for name, stage in STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    pieces = corpus_pipeline.run(spark, folder)
    ids = [{row[0] for row in rows} for rows in inputs]
    assert [before - after for before, after in zip(ids, ids[1:])] == list(
        map(set, BAD_DOCS_BY_STAGE)
    )
    expected_docs = CLEAN_DOCS | {0: f"{CLEAN_DOCS[0]}\n{FOOTER}"}
    assert_same_rows(
        inputs[-1],
        [(n, text, "aa", None, len(text)) for n, text in expected_docs.items()],
    )
    assert_same_rows(pieces.select("doc_id").distinct(), [(n,) for n in CLEAN_DOCS])


# Ids of the edge-case rows each stage removes. Row 3 appears twice, and row 4 differs only in case.
EXPECTED_REMOVALS = {
    "language_id": [0, 1, 2, 5],
    "line_dedup": [0, 1, 2],
    "near_dedup": [3, 4],
    "decontamination": [None],
    "packing": [],
}


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, EDGE_CASE_TEXTS[3]),
        (None, "no id"),
        (9, random_text(RNG, 100_000)),
    ]
    result = stage(spark, make_documents(spark, rows), folder)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.columns == DOCUMENT_COLUMNS
    expected = Counter(row[0] for row in rows) - Counter(EXPECTED_REMOVALS[name])
    assert Counter(row[0] for row in to_tuples(result)) == expected
    assert stage(spark, make_documents(spark, []), folder).isEmpty()
