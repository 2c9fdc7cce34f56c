-- Persistence scored at four 30-day origins per national series.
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
, numbered AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY ds) AS i, count(*) OVER (PARTITION BY item) AS n FROM filled)
, origins AS (SELECT CAST(unnest(range(1, 5)) AS INTEGER) AS k)
, cut AS (SELECT r.item, o.k, r.ds AS cutoff, r.y AS v FROM numbered r, origins o WHERE r.i = r.n - 30 * o.k AND r.n - 30 * o.k >= 60)
, pairs AS (SELECT c.item, c.k, c.cutoff, t.y, c.v FROM cut c JOIN numbered t ON t.item = c.item
            AND t.i BETWEEN t.n - 30 * c.k + 1 AND t.n - 30 * (c.k - 1))
SELECT item, k AS origin, cutoff,
       100.0 * avg(CASE WHEN y <> 0 THEN abs((y - v) / y) END) AS mape, sqrt(avg((y - v) * (y - v))) AS rmse,
       avg(abs(y - v)) AS mae, 100.0 * avg(CASE WHEN 0.95 * v <= y AND y <= 1.05 * v THEN 1.0 ELSE 0.0 END) AS coverage
FROM pairs GROUP BY item, k, cutoff
