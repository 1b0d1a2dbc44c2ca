"""Parallel replay produces the same verdicts and catalogue as a serial run, for any slicing."""

from __future__ import annotations

import random

import pytest

from cellarbook.operators.ordered import DEFAULT_SLICE_ROWS, SLICE_ROWS_SETTING
from cellarbook.plans.catalogue import replay, writes
from cellarbook.plans.catalogue.cap import CapRule
from cellarbook.queries import QUERIES
from cellarbook.sources.shop import Shop
from tests.made_up import START_TIME
from tests.serial import SerialCatalogue
from tests.support import assert_same_rows


def check_dry_run(spark, _, folder, limit=3):
    shop = Shop.from_folder(spark, folder)
    result = writes.dry_run_batches(
        shop.wine, shop.pdo, shop.wine_change, CapRule(limit)
    )
    assert_same_rows(
        result, SerialCatalogue(folder, limit).run_batches(dry_run=True)[1]
    )


def make_change(seq, batch, old_id, new_id, vintage):
    op = "INSERT" if old_id is None else "UPDATE"
    return (
        seq,
        batch,
        op,
        old_id,
        new_id,
        f"change {seq}",
        "1.00",
        1,
        vintage,
        2,
        START_TIME,
    )


@pytest.fixture
def sweeps(monkeypatch) -> list[tuple[int, int]]:
    """Record the change count and task count of each replay pass."""
    pass_stats, materialize = [], replay.materialize

    def materialize_and_record(df):
        materialized_df = materialize(df)
        if "verdict" in materialized_df.columns:
            pass_stats.append(
                (
                    materialized_df.filter("seq is not null").count(),
                    len(materialized_df.inputFiles()),
                )
            )
        return materialized_df

    monkeypatch.setattr(replay, "materialize", materialize_and_record)
    return pass_stats


def test_dry_run_uses_one_pass_across_multiple_tasks(spark, sample_dir, sweeps):
    QUERIES["wine_cap_first_violation"](spark, sample_dir)
    assert sweeps == [(len(SerialCatalogue(sample_dir).changes), replay.MIN_SLICES)]


def get_final_catalogue(reference):
    reference.run_batches()
    return reference.wines.values()
