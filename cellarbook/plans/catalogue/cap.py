"""The cap rule: at most three wines per vintage and protected designation of origin (PDO).

Groups are keyed on ``pdo_id``, while the exemption matches the exact PDO name. A wine with a null
vintage or PDO belongs to no group and is never capped. Ids missing from the PDO table are still capped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit

from cellarbook.functions.text import message, exceeds_varchar_limit
from cellarbook.operators.joins import lookup_join
from cellarbook.sources.schemas import NAME_LIMITS

GROUP_KEY = ["vintage", "pdo_id"]

# Writers match on this error text. The placeholders are the limit, the vintage and the PDO name.
CAP_MESSAGE = "No se permiten más de %s vinos con la misma añada (%s) y denominación de origen (%s)"


@dataclass(frozen=True)
class CapRule:
    """The maximum number of wines per group and the names of the exempt PDOs.

    The expressions read ``vintage``, ``pdo_id`` and the ``pdo_name`` that ``with_pdo_name`` adds.
    """

    limit: int = 3
    exempt_names: tuple[str, ...] = ("La Rioja",)

    def exempt(self) -> Column:
        """Return whether the row's PDO is exempt. Never null."""
        return col("pdo_name").isin(*self.exempt_names).eqNullSafe(True)

    def applies(self) -> Column:
        """Return whether the row's group is subject to the cap. Never null."""
        return isnotnull("vintage") & isnotnull("pdo_id") & ~self.exempt()

    def message(self) -> Column:
        """Return the error message for a row rejected by the cap."""
        return message(CAP_MESSAGE, lit(self.limit), col("vintage"), col("pdo_name"))


DEFAULT_RULE = CapRule()


def with_pdo_name(df: DataFrame, pdo_df: DataFrame) -> DataFrame:
    """Add ``pdo_name``, which is null for a null or unknown ``pdo_id``."""
    return lookup_join(df, pdo_df, "pdo_id", "left")


def is_pdo_name_too_long() -> Column:
    """Return whether ``pdo_name`` exceeds its length limit, which fails the write. Never null."""
    return exceeds_varchar_limit("pdo_name", NAME_LIMITS["pdo_name"])


def count_wines_by_group(
    wine_df: DataFrame, group_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return ``(vintage, pdo_id, wine_count)`` for non-empty groups, limited to ``group_keys_df`` if given."""
    members_df = wine_df.select(*GROUP_KEY).dropna()
    if group_keys_df is not None:
        members_df = lookup_join(
            members_df,
            group_keys_df.select(*GROUP_KEY).distinct(),
            GROUP_KEY,
            "left_semi",
        )
    return members_df.groupBy(*GROUP_KEY).agg(count("*").alias("wine_count"))
