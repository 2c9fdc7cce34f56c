-- Per (item, ds): mean price over the regions reporting that day.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
SELECT item, ds, avg(price) AS y, count(*) AS n_regions FROM panel GROUP BY item, ds
