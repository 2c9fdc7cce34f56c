-- Persistence scored on the last 30 rows of every series.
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
, numbered AS (SELECT *, count(*) OVER (PARTITION BY item, region) AS n,
                      row_number() OVER (PARTITION BY item, region ORDER BY ds DESC) AS rn FROM filled)
, train_last AS (SELECT item, region, arg_max(y, ds) AS v FROM numbered WHERE rn > 30 GROUP BY item, region)
, pairs AS (SELECT t.item, t.region, t.y, l.v AS yhat, 0.95 * l.v AS yhat_lower, 1.05 * l.v AS yhat_upper
            FROM numbered t JOIN train_last l ON t.item = l.item AND t.region = l.region WHERE t.rn <= 30)
, scores AS (SELECT item, region, 100.0 * avg(CASE WHEN y <> 0 THEN abs((y - yhat) / y) END) AS mape,
           sqrt(avg((y - yhat) * (y - yhat))) AS rmse, avg(abs(y - yhat)) AS mae,
           100.0 * avg(CASE WHEN yhat_lower <= y AND y <= yhat_upper THEN 1.0 ELSE 0.0 END) AS coverage FROM pairs GROUP BY item, region)
, ser AS (SELECT item, region, max(n) AS n FROM numbered GROUP BY item, region)
SELECT s.item, s.region, 'Persistence' AS model,
       CASE WHEN s.n >= 90 THEN c.mape END AS mape, CASE WHEN s.n >= 90 THEN c.rmse END AS rmse,
       CASE WHEN s.n >= 90 THEN c.mae END AS mae, CASE WHEN s.n >= 90 THEN c.coverage END AS coverage,
       CASE WHEN s.n < 90 THEN 'not enough data' END AS error
FROM ser s LEFT JOIN scores c ON s.item = c.item AND s.region = c.region
