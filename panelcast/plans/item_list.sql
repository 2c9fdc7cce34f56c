-- Distinct items of the valid rows, numbered in code-point order.
SELECT item, CAST(row_number() OVER (ORDER BY item) AS INTEGER) AS position
FROM (SELECT DISTINCT item FROM price_store WHERE region IS NOT NULL AND price > 0 AND isfinite(price))
