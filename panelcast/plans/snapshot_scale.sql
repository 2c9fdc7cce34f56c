-- Square-root marker size of each series' latest price within its item.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
, snap AS (SELECT item, region, arg_max(price, ds) AS price FROM panel GROUP BY item, region)
SELECT item, region, price,
       10 + (sqrt(price) - min(sqrt(price)) OVER (PARTITION BY item))
          / (max(sqrt(price)) OVER (PARTITION BY item) - min(sqrt(price)) OVER (PARTITION BY item) + 1e-9) * 30 AS size
FROM snap
