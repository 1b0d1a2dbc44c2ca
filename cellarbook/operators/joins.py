"""Join helpers for skewed or nullable join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from cellarbook.sources.scratch import materialize
from cellarbook.sources.task_sizes import get_hot_key_threshold

# Maximum number of rows to broadcast: about 100 MB in memory for a few fixed-width columns.
BROADCAST_ROWS = 1_000_000


def mask_partitioning(key: str) -> Column:
    """Wrap ``key`` in a no-op expression that hides its partitioning from the Spark planner."""
    return expr(f"greatest({key}, null)")


def lookup_join(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup ``table`` with one or a few rows per key.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution (AQE) splits
    a hot key across tasks, but only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Joining to an aggregate, or grouping by the join key
    afterwards, silently disables this skew handling. Masking the keys before and after the join
    isolates it from adjacent operators, so it can always be split. Null keys that cannot appear in
    the result are filtered before masking, so the predicate can be pushed down to the scans.
    """
    keys = [on] if isinstance(on, str) else list(on)
    keys_not_null = " and ".join(f"{key} is not null" for key in keys)
    table = table.filter(keys_not_null)
    if how in ("inner", "left_semi"):
        df = df.filter(keys_not_null)
    masked_keys = {key: mask_partitioning(key) for key in keys}
    return (
        df.withColumns(masked_keys)
        .join(table.withColumns(masked_keys), keys, how)
        .withColumns(masked_keys)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if its row count is small enough.

    Spark cannot estimate a filter's selectivity up front. By the time AQE has measured the result,
    the other side of the join, which may be the largest table, is already being shuffled.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def filter_by_keys(
    df: DataFrame, keys: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Semi-join a narrow ``df`` to the single-column DataFrame ``keys``.

    AQE detects skew by compressed size, and narrow rows sharing a key compress so well that millions
    can stay in one task. This function detects hot keys by row count and joins them separately, so
    their rows are not shuffled. ``df`` is scanned several times; passing ``counts`` as
    ``(key, row count)``, which may omit rare keys, saves one scan.
    """
    (key,) = keys.columns
    counts = df.groupBy(key).count() if counts is None else counts.toDF(key, "count")
    is_hot = col("count") > get_hot_key_threshold(df.sparkSession)
    hot_keys_df = broadcast_if_small(counts.filter(is_hot).select(key))
    if hot_keys_df.isEmpty():
        return lookup_join(df, keys, key, "left_semi")
    matched_hot_keys_df = broadcast_if_small(
        lookup_join(keys, hot_keys_df, key, "left_semi")
    )
    non_skewed_df = lookup_join(
        lookup_join(df, hot_keys_df, key, "left_anti"), keys, key, "left_semi"
    )
    return non_skewed_df.unionByName(
        lookup_join(df, matched_hot_keys_df, key, "left_semi")
    )


def within_key_range(df: DataFrame, key: str) -> Column:
    """Return a predicate that ``key`` is between its minimum and maximum in ``df``.

    Applied before a join on that key, it leaves the result unchanged but is pushed down to the
    Parquet scan. When ids increase over time, a recent batch then skips most of a long history.
    """
    return col(key).between(*df.agg(F.min(key), F.max(key)).first())


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality. ``how`` must be left-preserving."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
