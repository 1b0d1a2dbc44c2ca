-- The occupied groups of vintage and designation of origin.
SELECT vintage, pdo_id, pdo_name, pdo_name IS NOT DISTINCT FROM 'La Rioja' AS exempt,
       count(*) AS wine_count
FROM wine
LEFT JOIN pdo USING (pdo_id)
WHERE vintage IS NOT NULL AND pdo_id IS NOT NULL
GROUP BY ALL
