WITH shares AS (
    SELECT grape_id, CAST(amount AS DOUBLE) / count(*) OVER (PARTITION BY wine_id) AS share
    FROM $wine_sales
    LEFT JOIN (SELECT DISTINCT * FROM wine_grape WHERE grape_id IS NOT NULL) USING (wine_id)
)
SELECT grape_id, count(*) AS wines, sum(share) AS revenue FROM shares GROUP BY grape_id
