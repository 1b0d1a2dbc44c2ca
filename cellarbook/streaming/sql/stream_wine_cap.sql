SELECT DISTINCT c.wine_id, wine_name, price, winery_id, vintage, pdo_id, seq
FROM wine_change c
JOIN $wine_cap_insert USING (seq)
WHERE verdict = 'accepted'
UNION ALL
SELECT *, NULL FROM wine
