WITH inserts AS (
    SELECT *, wine_id IS NULL OR wine_id IN (SELECT wine_id FROM wine)
              OR seq > min(seq) OVER (PARTITION BY wine_id) AS bad_id
    FROM $named_changes
    WHERE op = 'INSERT'
), judged AS (
    SELECT seq, wine_id, cap_message, CASE
        WHEN bad_id THEN 'bad_id'
        WHEN cap_applies AND coalesce(wine_count, 0)
             + row_number() OVER (PARTITION BY bad_id, vintage, pdo_id ORDER BY seq) > 3
            THEN 'capped'
        ELSE 'accepted' END AS verdict
    FROM inserts
    LEFT JOIN $wine_groups USING (vintage, pdo_id)
)
SELECT seq, wine_id, verdict, if(verdict = 'capped', cap_message, NULL) AS message
FROM judged
