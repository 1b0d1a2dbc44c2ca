"""Catalogue jobs that run on a directory of the shop's tables.

Jobs that write operate on a copy of ``wine`` in a scratch store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.plans.catalogue import audit, history, inserts, validation, writes
from cellarbook.plans.catalogue.cap import DEFAULT_RULE, with_pdo_name
from cellarbook.plans.catalogue.changes import WINE
from cellarbook.sources.shop import Shop


def wine_cap_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each update independently against the stored catalogue and return its verdict."""
    shop = Shop.from_folder(spark, data_dir)
    return validation.validate_updates(shop.wine, shop.pdo, shop.wine_change)


def wine_cap_first_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row that would abort each batch if run in isolation on the stored catalogue."""
    shop = Shop.from_folder(spark, data_dir)
    return writes.dry_run_batches(shop.wine, shop.pdo, shop.wine_change)


def pdo_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name of each change's target PDO (designation of origin); null if unknown."""
    shop = Shop.from_folder(spark, data_dir)
    target_pdos = shop.wine_change.select("seq", "pdo_id").distinct()
    return with_pdo_name(target_pdos, shop.pdo).select("seq", "pdo_id", "pdo_name")


def pdo_exemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, for each wine, whether its PDO is exempt and whether the cap applies to it."""
    shop = Shop.from_folder(spark, data_dir)
    return with_pdo_name(shop.wine, shop.pdo).select(
        "wine_id",
        "pdo_name",
        DEFAULT_RULE.exempt().alias("exempt"),
        DEFAULT_RULE.applies().alias("cap_applies"),
    )


def vintage_pdo_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wines, free slots and pending inserts per vintage and PDO."""
    shop = Shop.from_folder(spark, data_dir)
    return audit.compute_group_occupancy(shop, shop.wine_change)


def wine_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups in the stored catalogue that already exceed the cap."""
    return audit.find_over_cap_groups(Shop.from_folder(spark, data_dir))


def cap_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cap violations for limits of 1 to 10, with and without the exemption."""
    return audit.compute_limit_sensitivity(Shop.from_folder(spark, data_dir))


def cap_excess_wines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wines to withdraw from over-cap groups and the sales affected."""
    return audit.find_excess_wines(Shop.from_folder(spark, data_dir))


def wine_id_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each renumbered wine's final id and the number of order lines using its original id."""
    shop = Shop.from_folder(spark, data_dir)
    return history.build_id_lineage(shop, shop.wine_change)
