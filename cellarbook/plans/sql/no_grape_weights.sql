-- How many times a purchase of each wine counts as spent on wine without a grape.
SELECT wine_id, count(*) FILTER (grape_id IS NULL) AS no_grape_weight,
       count(DISTINCT grape_id) AS known_grapes
FROM wine
LEFT JOIN wine_grape USING (wine_id)
GROUP BY wine_id
