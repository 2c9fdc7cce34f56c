-- Last value repeated for 180 days with a 5% band, for every series.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), obs AS (
    SELECT item, region, ds, price AS y FROM panel WHERE region <> 'National'
    UNION ALL
    SELECT item, 'National' AS region, ds, avg(price) AS y FROM panel GROUP BY item, ds
), nxt AS (
    SELECT item, region, ds, y, lead(y) OVER w AS ny, coalesce(lead(ds) OVER w - ds, 1) AS gap
    FROM obs WINDOW w AS (PARTITION BY item, region ORDER BY ds)
), filled AS (
    SELECT item, region, ds + CAST(k AS INTEGER) AS ds,
           CASE WHEN k = 0 THEN y ELSE y + (ny - y) * k / gap END AS y, k > 0 AS is_filled
    FROM (SELECT *, unnest(range(gap)) AS k FROM nxt)
)
, last AS (SELECT item, region, max(ds) AS T, arg_max(y, ds) AS v FROM filled GROUP BY item, region)
SELECT item, region, 'Persistence' AS model, CAST(step AS INTEGER) AS step, T + CAST(step AS INTEGER) AS ds,
       v AS yhat, v * 0.95 AS yhat_lower, v * 1.05 AS yhat_upper
FROM (SELECT *, unnest(range(1, 181)) AS step FROM last)
