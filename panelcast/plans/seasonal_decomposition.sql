-- Centred moving-average trend, phase-mean seasonal profile and residual per national series.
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
, numbered AS (
    SELECT item, ds, y, row_number() OVER (PARTITION BY item ORDER BY ds) - 1 AS i,
           count(*) OVER (PARTITION BY item) AS n
    FROM filled
), withp AS (SELECT *, least(365, n // 2) AS p FROM numbered)
, trended AS (
    SELECT a.item, a.ds, a.y, a.i, a.n, a.p,
           CASE WHEN a.p >= 1 AND a.i - a.p // 2 >= 0 AND a.i + (a.p - 1) // 2 < a.n THEN
               (SELECT avg(b.y) FROM withp b WHERE b.item = a.item AND b.i BETWEEN a.i - a.p // 2 AND a.i + (a.p - 1) // 2)
           END AS trend
    FROM withp a
), raw AS (
    SELECT *, coalesce(avg(y - trend) OVER (PARTITION BY item, CASE WHEN p >= 1 THEN i % p END), 0) AS r FROM trended
)
SELECT item, ds, y, trend,
       CASE WHEN n >= 2 THEN r - avg(r) OVER (PARTITION BY item) END AS seasonal,
       y - trend - CASE WHEN n >= 2 THEN r - avg(r) OVER (PARTITION BY item) END AS residual
FROM raw
