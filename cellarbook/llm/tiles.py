"""Partition pairwise comparisons within groups of any size into tiles that each fit in one task.

Some rows of a group are *probes*, which must be compared with every other row in the group. Probes
are hashed to the rows of a grid and all members to its columns, so each (probe, member) pair falls
in exactly one tile. Tasks compare within a tile and return only the results; the pairs are never
materialized as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cellarbook.operators.joins import broadcast_if_small, lookup_join


def into_tiles(
    members: DataFrame,
    group_cols: Sequence[str],
    key: str,
    is_probe: Column,
    weight: Column,
    max_weight: int,
) -> DataFrame:
    """Replicate each member to its tiles, adding ``tile``, ``is_left`` and ``is_right``.

    Within a tile, left rows are to be compared with right rows, and each side's total weight is at
    most about ``max_weight``. A group within that limit forms a single tile. Members of such a
    group, or of a group with no probes, appear exactly once.
    """
    grids = members.groupBy(*group_cols).agg(
        ceil(F.sum(when(is_probe, weight)) / max_weight).alias("grid_rows"),
        ceil(F.sum(weight) / max_weight).alias("grid_columns"),
    )
    num_rows = col("grid_rows")
    num_columns = col("grid_columns")
    row_start = pmod(xxhash64(key), num_rows) * num_columns
    column_index = pmod(xxhash64(key), num_columns)
    row_tiles = sequence(row_start, row_start + num_columns - 1)
    column_tiles = sequence(column_index, num_rows * num_columns - 1, num_columns)
    tiles = when(is_probe, array_union(row_tiles, column_tiles)).otherwise(column_tiles)
    return (
        lookup_join(
            members,
            broadcast_if_small(grids.filter(num_columns > 1)),
            group_cols,
            "left",
        )
        .fillna(1, ["grid_rows", "grid_columns"])
        .withColumn("tile", explode(tiles))
        .withColumn(
            "is_left",
            is_probe & col("tile").between(row_start, row_start + num_columns - 1),
        )
        .withColumn("is_right", col("tile") % num_columns == column_index)
        .drop("grid_rows", "grid_columns")
    )


def label_local_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label a tile's ``size`` rows with the lowest row connected by ``src``-``dst`` edges."""
    roots = np.arange(size)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
