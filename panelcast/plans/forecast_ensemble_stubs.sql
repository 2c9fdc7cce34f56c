-- One third each of persistence, weekly repeat and +10/day drift, in closed form.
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
                      row_number() OVER (PARTITION BY item, region ORDER BY ds DESC) AS rn FROM filled), last AS (SELECT item, region, max(ds) AS T, arg_max(y, ds) AS v, max(n) AS n FROM numbered GROUP BY item, region)
, steps AS (SELECT item, region, T, v, n, CAST(unnest(range(1, 181)) AS INTEGER) AS step FROM last)
, wk AS (
    SELECT s.*, f.y AS w FROM steps s
    JOIN filled f ON f.item = s.item AND f.region = s.region AND f.ds = s.T - 6 + (s.step - 1) % 7
)
SELECT item, 'Ensemble' AS model, step, T + step AS ds,
       v / 3 + w / 3 + (v + 10 * step) / 3 AS yhat,
       0.95 * v / 3 + 0.95 * w / 3 + 0.95 * (v + 10 * step) / 3 AS yhat_lower,
       1.05 * v / 3 + 1.05 * w / 3 + 1.05 * (v + 10 * step) / 3 AS yhat_upper
FROM wk WHERE n >= 90
