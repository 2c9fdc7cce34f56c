-- Per series, national ones included: price card, last 180 days and stored forecast.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), obs AS (
    SELECT item, region, ds, price AS y FROM panel WHERE region <> 'National'
    UNION ALL
    SELECT item, 'National', ds, avg(price) FROM panel GROUP BY item, ds
), nxt AS (
    SELECT item, region, ds, y, lead(y) OVER w AS ny, coalesce(lead(ds) OVER w - ds, 1) AS gap
    FROM obs WINDOW w AS (PARTITION BY item, region ORDER BY ds)
), filled AS (
    SELECT item, region, ds + CAST(k AS INTEGER) AS ds,
           CASE WHEN k = 0 THEN y ELSE y + (ny - y) * k / gap END AS y
    FROM (SELECT *, unnest(range(gap)) AS k FROM nxt)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY item, region ORDER BY ds DESC) AS rn,
           count(*) OVER (PARTITION BY item, region) AS n
    FROM filled
), history AS (
    SELECT item, region, arg_max(y, ds) AS last_y, list(struct_pack(ds := ds, y := y) ORDER BY ds) AS history
    FROM numbered WHERE rn <= 180 GROUP BY item, region
), card AS (
    SELECT item, region, 100.0 * (arg_max(y, ds) - arg_min(y, ds)) / arg_min(y, ds) AS change_pct,
           100.0 * stddev_samp(y) / avg(y) AS volatility_pct
    FROM numbered WHERE n >= 90 AND rn <= 90 GROUP BY item, region
), path AS (
    SELECT item, region, list(struct_pack(step := step, ds := ds, yhat := yhat, lower := yhat_lower, upper := yhat_upper)
                              ORDER BY step, ds, yhat, yhat_lower, yhat_upper) AS forecast
    FROM (SELECT DISTINCT * FROM forecast_store) GROUP BY item, region
)
SELECT item, region, last_y, change_pct, volatility_pct, history, coalesce(forecast, []) AS forecast
FROM history LEFT JOIN card USING (item, region) LEFT JOIN path USING (item, region)
