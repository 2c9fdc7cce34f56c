-- The clean panel in (item, region, ds) order with global and per-series positions.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
SELECT item, region, ds, price,
       row_number() OVER (ORDER BY item, region, ds) - 1 AS idx,
       row_number() OVER (PARTITION BY item, region ORDER BY ds) - 1 AS series_pos
FROM panel
