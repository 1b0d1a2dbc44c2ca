WITH RECURSIVE walk (wine_id, final_wine_id, hops, last_seq) AS (
    SELECT wine_id, wine_id, 0, CAST(NULL AS BIGINT) FROM wine
    UNION ALL
    SELECT w.wine_id, arg_min(c.wine_id, c.seq), hops + 1, min(c.seq)
    FROM walk w
    JOIN wine_change c ON c.old_wine_id = w.final_wine_id
    WHERE op = 'UPDATE' AND c.wine_id <> c.old_wine_id AND (hops = 0 OR c.seq > last_seq)
    GROUP BY w.wine_id, hops
)
SELECT *, (SELECT count(*) FROM order_line l WHERE l.wine_id = walk.wine_id) AS line_count
FROM walk
WHERE hops > 0
QUALIFY hops = max(hops) OVER (PARTITION BY wine_id)
