"""Pre-filtering (sifting) a large change feed avoids reprocessing without changing the results."""

from __future__ import annotations

import random

import pytest

from cellarbook.operators.ordered import SLICE_ROWS_SETTING
from cellarbook.plans.catalogue import replay, sifting
from cellarbook.plans.catalogue.changes import deduplicate_changes
from cellarbook.plans.catalogue.replay import TransactionMode
from cellarbook.plans.catalogue.shelves import Catalogue
from cellarbook.sources.scratch import materialize
from tests.made_up import PDOS, random_changes, random_wines
from tests.support import assert_same_rows, make_shop, settings, to_tuples


@pytest.fixture(autouse=True)
def long_from_twenty_changes(spark, monkeypatch):
    monkeypatch.setattr(replay, "MAX_UNSIFTED_CHANGES", 20)
    with settings(spark, {SLICE_ROWS_SETTING: 20}):
        yield


@pytest.fixture
def runs(monkeypatch) -> list[int]:
    """Record how many changes each pre-filter or replay pass processes in Python."""
    change_counts = []

    def materialize_and_record(df):
        materialized_df = materialize(df)
        if "verdict" in materialized_df.columns:
            change_counts.append(materialized_df.filter("entry is not null").count())
        return materialized_df

    for module in (replay, sifting):
        monkeypatch.setattr(module, "materialize", materialize_and_record)
    return change_counts


def test_prefiltering_preserves_results_with_duplicate_ids_and_null_ops(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(2)
    wines, feed = random_wines(rng, 30), random_changes(rng, 50, ids=45)
    feed += [(100 + n, 100 + n, None, *row[3:]) for n, row in enumerate(feed[:3])]
    shop = make_shop(
        spark, tmp_path, wine=wines + wines[::3], pdo=PDOS * 2, wine_change=feed
    )

    def run_replay():
        changes_df = deduplicate_changes(shop.wine_change)
        result = replay.replay(
            Catalogue(shop.wine), shop.pdo, changes_df, TransactionMode.STATEMENTS
        )
        size_deltas_df = (
            result.gains.groupBy("vintage", "pdo_id")
            .sum("gain")
            .filter("`sum(gain)` != 0")
        )
        return to_tuples(
            result.outcomes.select("seq", "verdict", "written")
        ) + to_tuples(size_deltas_df)

    prefiltered_result = run_replay()
    monkeypatch.setattr(replay, "MAX_UNSIFTED_CHANGES", 1000)
    assert_same_rows(prefiltered_result, run_replay())
