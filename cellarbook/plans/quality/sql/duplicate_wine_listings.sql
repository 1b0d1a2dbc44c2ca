WITH cleaned AS (
    SELECT wine_id, winery_id, vintage, pdo_id,
           trim(regexp_replace(lower(nfc_normalize(wine_name)), '[ \t\n\r\xA0]+', ' ', 'g'), ' ')
               AS spelling
    FROM wine
)
SELECT wine_id, min(wine_id) OVER listing AS keep_wine_id, count(*) OVER listing AS listings,
       (SELECT count(*) FROM order_line l WHERE l.wine_id = cleaned.wine_id) AS line_count
FROM cleaned
WHERE winery_id IS NOT NULL AND vintage IS NOT NULL AND pdo_id IS NOT NULL AND spelling <> ''
WINDOW listing AS (PARTITION BY winery_id, vintage, pdo_id, spelling)
QUALIFY listings > 1
