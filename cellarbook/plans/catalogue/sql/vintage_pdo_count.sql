WITH members AS (
    SELECT vintage, pdo_id, wine_id, NULL AS seq FROM wine
    UNION ALL
    SELECT vintage, pdo_id, NULL, seq FROM wine_change WHERE op = 'INSERT'
)
SELECT vintage, pdo_id, pdo_name, pdo_name IS NOT DISTINCT FROM 'La Rioja' AS exempt,
       count(wine_id) AS wine_count,
       CAST(if(exempt, NULL, greatest(3 - count(wine_id), 0)) AS INTEGER) AS free_slots,
       count(DISTINCT seq) AS pending_inserts
FROM members
LEFT JOIN pdo USING (pdo_id)
WHERE vintage IS NOT NULL AND pdo_id IS NOT NULL
GROUP BY vintage, pdo_id, pdo_name
