-- Last 30 national rows paired with persistence from the training part.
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
, numbered AS (SELECT *, count(*) OVER (PARTITION BY item, region) AS n,
                      row_number() OVER (PARTITION BY item, region ORDER BY ds DESC) AS rn FROM filled)
, train_last AS (SELECT item, region, arg_max(y, ds) AS v FROM numbered WHERE rn > 30 GROUP BY item, region)
SELECT t.item, t.ds, t.y, l.v AS yhat, 0.95 * l.v AS yhat_lower, 1.05 * l.v AS yhat_upper
FROM numbered t JOIN train_last l ON t.item = l.item AND t.region = l.region
WHERE t.rn <= 30 AND t.n >= 90
