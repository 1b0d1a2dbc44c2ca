"""Example-based tests for the cap rule and the guarantees of the catalogue write jobs."""

from __future__ import annotations

import logging

import pytest

from cellarbook import (
    WINE,
    CapRule,
    apply_batches,
    apply_statements,
    load_inserts,
)
from cellarbook.plans.catalogue import audit, validation, writes
from tests.support import (
    assert_same_rows,
    make_df,
    make_shop,
    read_table,
    to_tuples,
)

# Synthetic catalogue, defined by the wine ids in each (vintage, PDO) group.
PDOS = [(1, "La Rioja"), (2, "Rueda"), (3, "Toro"), (4, "la rioja")]
PDOS += [(5, "p" * 101), (6, "p" * 100 + " ")]
FULL = (2020, 2)
ONE_FREE = (2021, 2)
OVER = (2019, 3)
EXEMPT = (2020, 1)
UNKNOWN_PDO = (2020, 99)
NO_VINTAGE = (None, 2)
MISSPELT = (2020, 4)
NO_PDO = (2020, None)
GROUPS = {
    FULL: [1, 2, 3],
    ONE_FREE: [4, 5],
    OVER: [6, 7, 8, 9],
    EXEMPT: [10, 11, 12, 13],
    UNKNOWN_PDO: [14, 15, 16],
    NO_VINTAGE: [17, 18, 19, 20],
    MISSPELT: [21, 22, 23],
    NO_PDO: [24, 25, 26],
}
WINES = [(n, "stored", "1.00", 1, *group) for group, ids in GROUPS.items() for n in ids]
CAP_ERROR_MESSAGE = "No se permiten más de 3 vinos con la misma añada ({}) y denominación de origen ({})"


def make_insert(wine_id, group):
    return "INSERT", None, wine_id, "new", "2.00", 1, *group


def update(old_id, wine_id, group):
    return "UPDATE", old_id, wine_id, "new", "2.00", 1, *group


# Case name -> (changes, expected first failure as (position, reason) or None).
CASES = {
    "the third wine passes": ([make_insert(50, ONE_FREE)], None),
    "the fourth fails": ([make_insert(50, FULL)], (1, "capped")),
    "the exempt name passes": ([make_insert(50, EXEMPT)], None),
    "its case matters": ([make_insert(50, MISSPELT)], (1, "capped")),
    "an unknown PDO is capped": ([make_insert(50, UNKNOWN_PDO)], (1, "capped")),
    "nulls form no group": (
        [make_insert(50, NO_VINTAGE), make_insert(51, NO_PDO)],
        None,
    ),
    "an edit in a full group": ([update(1, 1, FULL)], None),
    "an edit in an over-full group": ([update(6, 6, OVER)], (1, "capped")),
    "a move into a full group": ([update(4, 4, FULL)], (1, "capped")),
    "a new id counts its old row": ([update(1, 50, FULL)], (1, "capped")),
    "rows see earlier rows": (
        [make_insert(50, ONE_FREE), make_insert(51, ONE_FREE)],
        (2, "capped"),
    ),
    "a move frees a slot": ([update(1, 1, EXEMPT), make_insert(50, FULL)], None),
    "but not in advance": (
        [make_insert(50, FULL), update(1, 1, EXEMPT)],
        (1, "capped"),
    ),
    "an update without a wine is unchecked": ([update(77, None, OVER)], None),
    "a taken id": ([make_insert(1, EXEMPT)], (1, "bad_id")),
    "a null id": ([update(1, None, EXEMPT)], (1, "bad_id")),
    "the cap comes before the id": ([make_insert(1, FULL)], (1, "capped")),
    "an unknown operation": ([("DELETE", *update(1, 1, FULL)[1:])], (1, "bad_op")),
}


def make_change_feed(spark, *batches, first_batch=0):
    rows = [
        (100 * batch_id + position, batch_id, *change, "2025-01-01 00:00:00")
        for batch_id, changes in enumerate(batches, first_batch)
        for position, change in enumerate(changes, 1)
    ]
    return make_df(spark, "wine_change", rows)


def get_inserted_ids(snapshot):
    return sorted(
        row[0] for row in to_tuples(snapshot.read(WINE).filter("wine_name = 'new'"))
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return make_shop(spark, tmp_path_factory.mktemp("shop"), wine=WINES, pdo=PDOS)


def test_dry_run_reports_first_failure_per_batch(spark, shop):
    changes = make_change_feed(spark, *[changes for changes, _ in CASES.values()])
    failures = writes.dry_run_batches(shop.wine, shop.pdo, changes).collect()
    actual = {
        list(CASES)[row.batch_id]: (row.seq % 100, row.reason) for row in failures
    }
    assert actual == {name: failure for name, (_, failure) in CASES.items() if failure}


def test_updates_are_validated_independently(spark, shop):
    updates = [
        update(1, 1, ONE_FREE),
        update(2, 2, ONE_FREE),
        update(3, 3, UNKNOWN_PDO),
    ]
    validated_df = validation.validate_updates(
        shop.wine, shop.pdo, make_change_feed(spark, updates)
    )
    capped_row = (3, 3, 3, "capped", CAP_ERROR_MESSAGE.format(2020, "<NULL>"))
    assert_same_rows(
        validated_df,
        [(1, 1, 2, "accepted", None), (2, 2, 2, "accepted", None), capped_row],
    )


def test_audit_respects_custom_cap_rule(shop):
    assert_same_rows(audit.find_over_cap_groups(shop), [(*OVER, "Toro", 4)])
    no_exemptions_df = audit.find_over_cap_groups(shop, CapRule(exempt_names=()))
    assert_same_rows(no_exemptions_df, [(*OVER, "Toro", 4), (*EXEMPT, "La Rioja", 4)])
    assert_same_rows(audit.find_over_cap_groups(shop, CapRule(limit=4)), [])
