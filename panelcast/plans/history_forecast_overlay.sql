-- Last 180 national actuals per item followed by its stored national forecast.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), obs AS (
    SELECT item, 'National' AS region, ds, avg(price) AS y FROM panel GROUP BY item, ds
), nxt AS (
    SELECT item, region, ds, y, lead(y) OVER w AS ny, coalesce(lead(ds) OVER w - ds, 1) AS gap
    FROM obs WINDOW w AS (PARTITION BY item, region ORDER BY ds)
), filled AS (
    SELECT item, region, ds + CAST(k AS INTEGER) AS ds,
           CASE WHEN k = 0 THEN y ELSE y + (ny - y) * k / gap END AS y, k > 0 AS is_filled
    FROM (SELECT *, unnest(range(gap)) AS k FROM nxt)
)
, fs AS (SELECT DISTINCT * FROM forecast_store)
SELECT item, 'actual' AS kind, ds, y AS value, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
FROM (SELECT *, row_number() OVER (PARTITION BY item ORDER BY ds DESC) AS rn FROM filled) WHERE rn <= 180
UNION ALL
SELECT item, 'forecast', ds, yhat, yhat_lower, yhat_upper FROM fs
WHERE region = 'National' AND item IN (SELECT item FROM filled)
