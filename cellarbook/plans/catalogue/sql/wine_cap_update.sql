WITH updates AS (
    SELECT *, EXISTS (FROM wine w WHERE w.wine_id = c.old_wine_id) AS found,
           (SELECT count(*) FROM wine w
            WHERE w.vintage = c.vintage AND w.pdo_id = c.pdo_id
              AND w.wine_id <> c.wine_id) AS peers
    FROM $named_changes c
    WHERE op = 'UPDATE'
)
SELECT seq, wine_id, peers,
       CASE WHEN NOT found THEN 'no_match'
            WHEN length(rtrim(pdo_name, ' ')) > 100 THEN 'pdo_name_too_long'
            WHEN cap_applies AND peers >= 3 THEN 'capped'
            ELSE 'accepted' END AS verdict,
       if(verdict = 'capped', cap_message, NULL) AS message
FROM updates
