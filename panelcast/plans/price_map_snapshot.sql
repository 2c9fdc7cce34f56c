-- Located regions' latest price per item with marker sizes over the located rows.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
, snap AS (SELECT item, region, max(ds) AS ds, arg_max(price, ds) AS price FROM panel GROUP BY item, region)
, located AS (SELECT s.*, c.lat, c.lon FROM snap s JOIN region_coords c ON s.region = c.region)
SELECT item, region, ds, price, lat, lon,
       10 + (sqrt(price) - min(sqrt(price)) OVER (PARTITION BY item))
          / (max(sqrt(price)) OVER (PARTITION BY item) - min(sqrt(price)) OVER (PARTITION BY item) + 1e-9) * 30 AS size
FROM located
