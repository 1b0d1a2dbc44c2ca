"""Property-based tests comparing the per-slice task with a brute-force reference implementation."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellarbook.plans.catalogue.slice_task import PLACEMENT_TYPE, run_slice
from tests.serial import SerialCatalogue
from tests.support import make_arrow_table

FEED_SCHEMA = (
    "seq bigint, transaction bigint, op string, old_wine_id bigint, wine_id bigint, vintage int, "
    "pdo_id bigint, cap int, long_name boolean, foregone string, split bigint, verdict string, "
    "written boolean"
)
SIZES_SCHEMA = "vintage int, pdo_id bigint, size bigint"
GROUP_LIMIT = 2

# Adjacent ids above 2^53 would collide if they were ever cast to double.
IDS = [0, 1, 2, 3, 2**63 - 2, 2**63 - 1]
CAPPED_GROUPS = [(0, 0), (2021, 0), (2021, 5)]
PDOS = [(5, "p" * 101)]

ids = st.sampled_from(IDS)
groups = st.sampled_from([(0, 0), (0, 0), *CAPPED_GROUPS, (None, 0)])
ops = st.sampled_from(["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"])
catalogues = st.dictionaries(ids, groups)
feeds = st.lists(
    st.tuples(st.integers(0, 6), ops, ids | st.none(), ids | st.none(), groups)
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def run_task(catalogue, feed, batched, keep=True, others=0):
    """Run one slice and return its evaluated changes in execution order, and its state rows.

    ``others`` is added to the initial size of each capped group.
    """
    rows = []
    for seq, (batch, op, old_id, new_id, group) in enumerate(feed):
        precomputed_verdict = {
            ("DELETE", old_id): "bad_op",
            ("UPDATE", None): "no_match",
        }.get((op, old_id))
        is_capped = group in CAPPED_GROUPS and not (
            keep and (op, new_id) == ("UPDATE", None)
        )
        rule_fields = (
            GROUP_LIMIT if is_capped else None,
            keep and group[1] == 5,
            precomputed_verdict,
        )
        ordering_fields = seq, batch if batched else seq
        rows.append(
            (
                *ordering_fields,
                op,
                old_id,
                new_id,
                *group,
                *rule_fields,
                None,
                None,
                None,
            )
        )
    placements = [
        (wine_id in catalogue, *catalogue.get(wine_id, (None, None))) for wine_id in IDS
    ]
    group_sizes = Counter(catalogue.values())
    tables = [
        make_arrow_table(FEED_SCHEMA, rows),
        pa.table({"wine_id": IDS, "place": pa.array(placements, PLACEMENT_TYPE)}),
        make_arrow_table(
            SIZES_SCHEMA,
            [(*group, group_sizes[group] + others) for group in CAPPED_GROUPS],
        ),
    ]
    result = run_slice(
        pa.concat_tables(tables, promote_options="default"), keep
    ).to_pylist()
    return result[: len(feed)], result[len(feed) :]


def make_reference_catalogue(catalogue, feed):
    wines = [
        (wine_id, None, None, None, *group) for wine_id, group in catalogue.items()
    ]
    changes = [
        (seq, *row[:4], None, None, None, *row[4], None) for seq, row in enumerate(feed)
    ]
    return SerialCatalogue(
        {"wine": wines, "pdo": PDOS, "wine_change": changes}, GROUP_LIMIT
    )


@hypothesis_settings
@given(catalogues, feeds)
def test_single_statements_match_reference(catalogue, feed):
    rows, _ = run_task(catalogue, feed, batched=False)
    expected = [
        (*row[:3], row[3] == 1)
        for row in make_reference_catalogue(catalogue, feed).run_statements()
    ]
    assert [
        (row["seq"], row["wine_id"], row["verdict"], row["written"]) for row in rows
    ] == expected


@hypothesis_settings
@given(catalogues, feeds, st.booleans())
def test_batches_match_reference(catalogue, feed, keep):
    (rows, state_rows), reference = run_task(
        catalogue, feed, True, keep
    ), make_reference_catalogue(catalogue, feed)
    first_failures = {
        row["transaction"]: (row["seq"], row["verdict"])
        for row in reversed(rows)
        if row["verdict"] not in ("applied", "no_match")
    }
    log, failures = reference.run_batches(dry_run=not keep)
    assert first_failures == {
        batch: (seq, reason) for batch, seq, *_, reason in failures
    }
    write_counts = Counter(row["transaction"] for row in rows if row["written"])
    assert write_counts == Counter({row[0]: row[-1] for row in log if keep})

    group_sizes = Counter(group for group in catalogue.values() if None not in group)
    group_sizes.update(
        {
            (row["vintage"], row["pdo_id"]): row["gain"]
            for row in state_rows
            if row["gain"]
        }
    )
    assert group_sizes == Counter(
        row[4:] for row in reference.wines.values() if None not in row[4:]
    )


@hypothesis_settings
@given(catalogues, feeds, st.integers(0, 2), st.integers(0, 2))
def test_verdicts_unchanged_iff_initial_sizes_within_bounds(
    catalogue, feed, assumed_offset, actual_offset
):
    rows, state_rows = run_task(catalogue, feed, batched=True, others=assumed_offset)
    group_sizes = Counter(catalogue.values())

    def is_within_bounds(state_row):
        size = group_sizes[state_row["vintage"], state_row["pdo_id"]] + actual_offset
        low, high = (
            size if state_row[bound] is None else state_row[bound]
            for bound in ("min_size", "max_size")
        )
        return low <= size <= high

    assert all(map(is_within_bounds, state_rows)) == (
        rows == run_task(catalogue, feed, True, others=actual_offset)[0]
    )


def test_slice_streams_batches_without_retaining_null_columns_of_state_rows():
    change = make_arrow_table(
        FEED_SCHEMA, [(1, 1, "UPDATE", 7, 7, None, None, None, False, *[None] * 4)]
    )
    empty_placements = pa.array([(False, None, None)] * 5000, PLACEMENT_TYPE)
    input_bytes = []

    def generate_batches():
        for start in range(0, 200_000, 5000):
            state_table = pa.table(
                {"wine_id": range(start, start + 5000), "place": empty_placements}
            )
            tables = [
                change[:0] if start else change,
                state_table,
                make_arrow_table(SIZES_SCHEMA, []),
            ]
            input_table = pa.concat_tables(tables, promote_options="default")
            input_bytes.append(input_table.nbytes)
            yield from input_table.to_batches()

    baseline_bytes = pa.total_allocated_bytes()
    result = run_slice(generate_batches(), keep=True)
    assert (len(result), result["verdict"][0].as_py()) == (200_001, "no_match")
    assert pa.total_allocated_bytes() - baseline_bytes < sum(input_bytes) / 2
