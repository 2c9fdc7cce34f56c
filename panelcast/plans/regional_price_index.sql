-- Each price against the mean of its item and day, averaged by month.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), means AS (
    SELECT item, ds, avg(price) AS mean_price FROM panel GROUP BY item, ds
)
SELECT p.item, p.region, CAST(date_trunc('month', p.ds) AS DATE) AS month, avg(100 * p.price / m.mean_price) AS price_index, count(*) AS n_days
FROM panel p JOIN means m ON m.item = p.item AND m.ds = p.ds GROUP BY ALL
