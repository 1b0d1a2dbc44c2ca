-- The updates that keep their wine's id, each once.
SELECT DISTINCT wine_id, seq, changed_at, price
FROM wine_change
WHERE op = 'UPDATE' AND old_wine_id = wine_id
