"""Check which stored favourites are still in the catalogue, using Spark SQL on a store's views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FAVORITE_LISTINGS_SQL = """
WITH favorites AS (
    SELECT favorite_wine_name, favorite_winery_name, count(*) AS customers,
           CAST(sum(total_spent) AS DECIMAL(38, 2)) AS total_spent
    FROM IDENTIFIER(:database || '.report_customer')
    GROUP BY ALL
),
listed AS (
    SELECT wine_name AS favorite_wine_name, winery_name AS favorite_winery_name,
           count(*) AS listings, min(price) AS lowest_price
    FROM IDENTIFIER(:database || '.wine')
    JOIN IDENTIFIER(:database || '.winery') USING (winery_id)
    GROUP BY ALL
)
SELECT favorites.*, coalesce(listings, 0) AS listings, lowest_price
FROM favorites LEFT JOIN listed USING (favorite_wine_name, favorite_winery_name)
"""


def query_favorite_listings(spark: SparkSession, database: str) -> DataFrame:
    """Return each stored favourite's customer count, total spend, listing count and lowest price."""
    return spark.sql(FAVORITE_LISTINGS_SQL, args={"database": database})
