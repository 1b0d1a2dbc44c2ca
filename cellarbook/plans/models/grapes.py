"""Suggest a grape for each wine based on the grapes of related wines.

The suggestion is the most common grape in the wine's PDO, falling back to its winery and then to
the whole catalogue. The first two use out-of-fold counts and the last uses leave-one-out counts, so
a wine's own labels never leak into its prediction and labelled wines can be used to measure accuracy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    isnotnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from cellarbook.operators.joins import lookup_join
from cellarbook.operators.ordered import with_row_number
from cellarbook.plans.sales.products import get_wine_grape_pairs
from cellarbook.sources.scratch import materialize
from cellarbook.sources.shop import Shop

FOLDS = 5

# Columns to group votes by, most predictive first.
GROUPING_COLUMNS = ("pdo_id", "winery_id")


def _explode_group_keys() -> Column:
    """Explode a wine into one ``(level, area)`` row per grouping column."""
    return posexplode(array(*GROUPING_COLUMNS)).alias("level", "area")


def _get_out_of_fold_modes(labels: DataFrame) -> DataFrame:
    """Return each group's ``winners``: for each fold, the most common grape in the other folds."""
    vote_counts = {
        f"votes_{fold}": count_if(col("fold") != fold) for fold in range(FOLDS)
    }
    fold_modes = [F.min(_vote_sort_key(col(name)))["grape_id"] for name in vote_counts]
    return (
        labels.select(_explode_group_keys(), "grape_id", "fold")
        .groupBy("level", "area", "grape_id")
        .agg(*[count.alias(name) for name, count in vote_counts.items()])
        .groupBy("level", "area")
        .agg(array(*fold_modes).alias("winners"))
    )


def _get_leave_one_out_mode(wines: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(wine_id, labelled, common_grape)`` with the most common grape among all other wines.

    This is either the top-ranked of the wine's own grapes after subtracting its vote, or the
    top-ranked grape that it does not have.
    """
    vote_counts = labels.groupBy("grape_id").agg(F.count("*").alias("votes"))
    ranked_grapes = materialize(
        with_row_number(vote_counts, [], [desc("votes"), "grape_id"], "place")
    )
    best_own_grape = F.min(_vote_sort_key(col("votes") - 1))
    own_grapes = (
        lookup_join(labels, ranked_grapes, "grape_id")
        .groupBy("wine_id")
        .agg(best_own_grape.alias("own"), collect_list("place").alias("places"))
    )
    missing_ranks = array_except(sequence(lit(1), array_size("places") + 1), "places")
    candidates = wines.join(own_grapes, "wine_id", "left").withColumn(
        "place", coalesce(array_min(missing_ranks), lit(1))
    )
    return lookup_join(candidates, ranked_grapes, "place", "left").select(
        "wine_id",
        isnotnull("places").alias("labelled"),
        least("own", _vote_sort_key(col("votes")))["grape_id"].alias("common_grape"),
    )


def _vote_sort_key(votes: Column) -> Column:
    """Build a sort key for votes descending, then ``grape_id`` ascending; null if there are no votes."""
    return when(votes > 0, struct((-votes).alias("against"), "grape_id"))


def suggest_grapes(shop: Shop) -> DataFrame:
    """Return ``(wine_id, labelled, grape_id)``; ``grape_id`` is null only if no other wine has one."""
    fold = pmod(F.hash("wine_id"), lit(FOLDS)).alias("fold")
    wines = shop.wine.select("wine_id", fold, *GROUPING_COLUMNS)
    labels = materialize(lookup_join(get_wine_grape_pairs(shop), wines, "wine_id"))

    wine_groups = wines.select("wine_id", "fold", _explode_group_keys())
    group_predictions = (
        lookup_join(wine_groups, _get_out_of_fold_modes(labels), ["level", "area"])
        .withColumn("grape_id", get("winners", "fold"))
        .dropna(subset=["grape_id"])
        .groupBy("wine_id")
        .agg(min_by("grape_id", "level").alias("grape_id"))
    )
    return (
        _get_leave_one_out_mode(wines, labels)
        .join(group_predictions, "wine_id", "left")
        .select(
            "wine_id",
            "labelled",
            coalesce("grape_id", "common_grape").alias("grape_id"),
        )
    )
