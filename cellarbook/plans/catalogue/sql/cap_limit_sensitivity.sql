WITH scenarios AS (
    SELECT CAST(range AS INTEGER) AS cap_limit, unnest([true, false]) AS with_exemption
    FROM range(1, 11)
)
SELECT cap_limit, with_exemption,
       count(*) FILTER (wine_count = cap_limit) AS full_groups,
       count(*) FILTER (wine_count > cap_limit) AS over_groups,
       CAST(sum(if(wine_count > cap_limit, wine_count - cap_limit, 0)) AS BIGINT) AS excess_wines,
       CAST(sum(if(wine_count > cap_limit, wine_count, 0)) AS BIGINT) AS frozen_wines
FROM scenarios
LEFT JOIN $wine_groups ON NOT (with_exemption AND exempt)
GROUP BY ALL
