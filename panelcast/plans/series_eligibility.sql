-- Per series: observed span and counts, and the 90-day length checks.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), obs AS (
    SELECT item, region, ds, price AS y FROM panel WHERE region <> 'National'
    UNION ALL
    SELECT item, 'National' AS region, ds, avg(price) AS y FROM panel GROUP BY item, ds
)
SELECT item, region, min(ds) AS first_ds, max(ds) AS last_ds,
       CAST(max(ds) - min(ds) + 1 AS BIGINT) AS n_days, count(*) AS n_observed,
       max(ds) - min(ds) + 1 >= 90 AS can_forecast, max(ds) - min(ds) + 1 >= 90 AS can_backtest,
       max(ds) - min(ds) + 1 >= 90 AS can_card
FROM obs GROUP BY item, region
