WITH changes AS $named_changes,
sources AS (SELECT wine_id, seq FROM changes UNION ALL SELECT wine_id, NULL FROM wine),
mentions AS (SELECT batch_id, seq, unnest([wine_id, old_wine_id]) AS id FROM changes)
SELECT seq, 'repeated' AS problem, batch_id FROM wine_change GROUP BY ALL HAVING count(*) > 1
UNION
SELECT seq, 'bad_op', batch_id FROM changes WHERE op NOT IN ('INSERT', 'UPDATE')
UNION
SELECT seq, 'null_id', batch_id FROM changes
WHERE wine_id IS NULL OR (op = 'UPDATE' AND old_wine_id IS NULL)
UNION
SELECT seq, 'unknown_wine', batch_id FROM changes c
WHERE op = 'UPDATE' AND old_wine_id IS NOT NULL AND NOT EXISTS (
    FROM sources s WHERE s.wine_id = c.old_wine_id AND (s.seq IS NULL OR s.seq < c.seq))
UNION
SELECT seq, 'id_reused', batch_id FROM changes c
WHERE (op = 'INSERT' OR (op = 'UPDATE' AND old_wine_id <> wine_id)) AND EXISTS (
    FROM sources s WHERE s.wine_id = c.wine_id AND (s.seq IS NULL OR s.seq < c.seq))
UNION
SELECT seq, 'touched_twice', batch_id FROM mentions m
WHERE EXISTS (FROM mentions e WHERE e.batch_id = m.batch_id AND e.id = m.id AND e.seq < m.seq)
UNION
SELECT seq, 'name_too_long', batch_id FROM changes
WHERE length(rtrim(wine_name, ' ')) > 100 OR length(rtrim(pdo_name, ' ')) > 100
