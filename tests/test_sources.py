"""Tests for table reading and loading, the versioned store and scratch space."""

from __future__ import annotations
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from cellarbook.plans.quality import loading
from cellarbook.sources import scratch
from cellarbook.sources.shop import Shop
from cellarbook.sources.tables import Table
from tests.support import (
    write_stream_file,
    make_df,
    read_table,
    settings,
    to_tuples,
)

PAIR_SCHEMA = "id bigint, label string"
KEYED_TABLE = Table("keyed", PAIR_SCHEMA, key=("id",))
LOG_TABLE = Table("log", PAIR_SCHEMA)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, PAIR_SCHEMA, rows)


def test_shop_reads_new_files_only_after_reopening(spark, tmp_path):
    write_stream_file(tmp_path, "pdo", [(1, "a")])
    shop = Shop.from_folder(spark, str(tmp_path)).replace(
        winery=make_df(spark, "winery", [])
    )
    assert shop.pdo.count() == 1
    write_stream_file(tmp_path, "pdo", [(2, "b")])
    assert (shop.pdo.count(), shop.reopened().pdo.count()) == (1, 2)
    assert shop.reopened().winery is shop.winery


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_tables(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {scratch.CHECKPOINT_SETTING: tmp_path}):
            unscoped_df = scratch.materialize(spark.range(3))
            with scratch.scratch_scope(spark):
                scratch.materialize(spark.range(5))
                assert len(list(tmp_path.iterdir())) == 2
    assert len(list(tmp_path.iterdir())) == 1 and unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077"])
def test_scratch_root_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_fingerprint_ignores_row_order_but_not_values_or_duplicates(spark):
    def compute_fingerprint(*rows):
        shop = Shop(lambda name: make_df(spark, name, rows))
        return to_tuples(loading.fingerprint_tables(shop, ["wine_grape"]))[0]

    original = compute_fingerprint((1, None), (2, 3), (2, 3))
    assert original[:2] == ("wine_grape", 3)
    assert compute_fingerprint((2, 3), (1, None), (2, 3)) == original
    assert compute_fingerprint((None, 1), (2, 3), (2, 3)) != original
    assert compute_fingerprint((1, None), (1, None), (2, 3)) != original
