WITH timeline AS (
    SELECT wine_id, changed_at, price
    FROM $price_updates
    SEMI JOIN wine USING (wine_id)
    QUALIFY seq = max(seq) OVER (PARTITION BY wine_id, changed_at)
    UNION ALL
    SELECT wine_id, NULL, price FROM wine
), starts AS (
    SELECT *
    FROM timeline
    QUALIFY changed_at IS NULL OR price IS DISTINCT FROM
        lag(price) OVER (PARTITION BY wine_id ORDER BY changed_at NULLS FIRST)
)
SELECT wine_id, CAST(row_number() OVER in_time AS INTEGER) AS version, price,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY wine_id ORDER BY changed_at NULLS FIRST)
