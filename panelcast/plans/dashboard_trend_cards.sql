-- Per item: the last 90 days of the filled national series as a trend card.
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
           CASE WHEN k = 0 THEN y ELSE y + (ny - y) * k / gap END AS y
    FROM (SELECT *, unnest(range(gap)) AS k FROM nxt)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY item, region ORDER BY ds DESC) AS rn,
           count(*) OVER (PARTITION BY item, region) AS n
    FROM filled
), tail AS (SELECT * FROM numbered WHERE n >= 90 AND rn <= 90)
SELECT item, region,
       arg_max(y, ds) AS last_y,
       CASE WHEN arg_min(y, ds) = 0 THEN 0.0
            ELSE 100.0 * (arg_max(y, ds) - arg_min(y, ds)) / arg_min(y, ds) END AS change_pct,
       CASE WHEN avg(y) = 0 THEN 0.0 ELSE 100.0 * stddev_samp(y) / avg(y) END AS volatility_pct,
       list(struct_pack(ds := ds, y := y) ORDER BY ds) AS points
FROM tail GROUP BY item, region
