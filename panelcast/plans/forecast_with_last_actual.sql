-- Stored rows tagged with their series' current last actual and whether they lag it.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
, cur AS (
    SELECT item, region, arg_max(price, ds) AS current_last_y, max(ds) AS current_last_ds
    FROM panel WHERE region <> 'National' GROUP BY item, region
    UNION ALL
    SELECT item, 'National', arg_max(y, ds), max(ds) FROM (SELECT item, ds, avg(price) AS y FROM panel GROUP BY item, ds)
    GROUP BY item
), fs AS (SELECT DISTINCT * FROM forecast_store)
SELECT s.item, s.region, s.step, s.ds, s.yhat, s.last_ds, c.current_last_y, c.current_last_ds,
       s.last_ds < c.current_last_ds AS is_behind
FROM fs s LEFT JOIN cur c ON s.item = c.item AND s.region = c.region
