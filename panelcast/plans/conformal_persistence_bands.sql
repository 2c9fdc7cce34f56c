-- Persistence with a band from the 24th smallest of 30 holdout absolute errors.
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
, train_last AS (SELECT item, arg_max(y, ds) AS v FROM numbered WHERE rn > 30 GROUP BY item)
, q AS (SELECT t.item, list_sort(list(abs(t.y - l.v)))[24] AS q FROM numbered t JOIN train_last l ON t.item = l.item
        WHERE t.rn <= 30 AND t.n >= 90 GROUP BY t.item)
, last AS (SELECT item, max(ds) AS T, arg_max(y, ds) AS v FROM numbered GROUP BY item)
SELECT l.item, CAST(s AS INTEGER) AS step, l.T + CAST(s AS INTEGER) AS ds, l.v AS yhat,
       greatest(l.v - q.q, 0) AS yhat_lower, l.v + q.q AS yhat_upper, q.q
FROM last l JOIN q ON l.item = q.item, unnest(range(1, 181)) u(s)
