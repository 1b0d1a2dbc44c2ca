"""Synthetic test documents, from plain text to edge cases."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Covers null, empty and blank texts, unusual whitespace, non-Latin scripts and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "12 345 !?",
    "a\xa0b \xa0 c  d\n\n e   f\x00 g \x1c h \x85 i ",
    "Ünï ÜNÏ é ΟΔΟΣ 中文 字 🍇🍇 it's <|endoftext|>",
    "x" * 70_000,
]

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_COLUMNS = """
    count word seed seeds bucket buckets label family tile pivot size high low position flips lines
    row kept n_lines n_shingles n_words n_tokens pool shard part lane score lang_pred item item_id
    words ids start length offset level first_id copies nearest width perplexity component_id
""".split()


def random_text(rng: random.Random, n_words: int, letters: str = "aeiklmnorstu") -> str:
    """Generate a text of random words. Short words repeat frequently."""
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 7))) for _ in range(n_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples and add the clashing columns."""
    ids, texts, languages = list(zip(*[(*row, None)[:3] for row in rows])) or (
        [],
        [],
        [],
    )
    table = pa.table(
        {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(languages, pa.string()),
            "source": pa.nulls(len(ids), pa.string()),
            "n_chars": pa.nulls(len(ids), pa.int64()),
        }
    )
    return with_clashing_columns(spark.createDataFrame(table).repartition(partitions))


def spy_on_tiled_row_counts(monkeypatch, module) -> list[int]:
    """Patch ``module.into_tiles`` and return a list that records each call's output row count."""
    counts, original = [], module.into_tiles

    def spy(*args):
        tiles = original(*args)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(module, "into_tiles", spy)
    return counts


def brute_force_components(ids, is_linked) -> dict[int, int]:
    """Map each id to the lowest id in its connected component by checking all pairs."""
    labels = {node: node for node in ids}
    for a in ids:
        for b in ids:
            if a < b and labels[a] != labels[b] and is_linked(a, b):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    node: low if label == high else label
                    for node, label in labels.items()
                }
    return labels
