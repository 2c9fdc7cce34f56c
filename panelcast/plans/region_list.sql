-- The national label first, then the distinct regions in code-point order.
SELECT 'National' AS region, 1 AS position
UNION ALL
SELECT region, CAST(1 + row_number() OVER (ORDER BY region) AS INTEGER) AS position
FROM (SELECT DISTINCT region FROM price_store
      WHERE region IS NOT NULL AND price > 0 AND isfinite(price) AND region <> 'National')
