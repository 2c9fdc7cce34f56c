-- Each series' latest observed price on or before 2025-06-30.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
SELECT item, region, max(ds) AS ds, arg_max(price, ds) AS price
FROM panel WHERE ds <= DATE '2025-06-30' GROUP BY item, region
