WITH writes AS (
    SELECT wine_id, seq, vintage, pdo_id FROM wine_change
    WHERE op IN ('INSERT', 'UPDATE') AND wine_id IS NOT NULL
    UNION ALL
    SELECT old_wine_id, seq, NULL, NULL FROM wine_change
    WHERE op = 'UPDATE' AND old_wine_id <> wine_id
    UNION ALL
    SELECT wine_id, NULL, vintage, pdo_id FROM wine
), latest AS (
    SELECT *
    FROM writes
    QUALIFY row_number() OVER (PARTITION BY wine_id ORDER BY seq DESC NULLS LAST) = 1
)
SELECT vintage, pdo_id, pdo.pdo_name, count(*) AS wine_count,
       coalesce(g.wine_count, 0) AS stored_count
FROM latest
LEFT JOIN pdo USING (pdo_id)
LEFT JOIN $wine_groups g USING (vintage, pdo_id)
WHERE vintage IS NOT NULL AND pdo_id IS NOT NULL AND pdo.pdo_name IS DISTINCT FROM 'La Rioja'
GROUP BY ALL
HAVING count(*) > 3
