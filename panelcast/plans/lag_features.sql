-- Each series' value 1, 2, 3, 7, 14 and 30 rows earlier.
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
SELECT item, region, ds, y, lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3, lag(y, 7) OVER w AS lag_7, lag(y, 14) OVER w AS lag_14, lag(y, 30) OVER w AS lag_30 FROM filled WINDOW w AS (PARTITION BY item, region ORDER BY ds),
       w7 AS (PARTITION BY item, region ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w30 AS (PARTITION BY item, region ORDER BY ds ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
