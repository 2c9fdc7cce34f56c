-- Regions with valid prices but no exactly named coordinates.
WITH regions AS (
    SELECT region, count(*) AS n_rows FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price) GROUP BY region
), lowered AS (
    SELECT lower(region) AS lc, count(*) AS k, min(region) AS name FROM region_coords GROUP BY lower(region)
)
SELECT r.region, CASE WHEN l.k = 1 THEN l.name END AS case_match, r.n_rows
FROM regions r LEFT JOIN lowered l ON lower(r.region) = l.lc
WHERE r.region NOT IN (SELECT region FROM region_coords)
