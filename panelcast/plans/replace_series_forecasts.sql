-- Stored rows of untouched series plus fresh persistence rows for requested regional series.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), obs AS (
    SELECT item, region, ds, price AS y FROM panel
), nxt AS (
    SELECT item, region, ds, y, lead(y) OVER w AS ny, coalesce(lead(ds) OVER w - ds, 1) AS gap
    FROM obs WINDOW w AS (PARTITION BY item, region ORDER BY ds)
), filled AS (
    SELECT item, region, ds + CAST(k AS INTEGER) AS ds,
           CASE WHEN k = 0 THEN y ELSE y + (ny - y) * k / gap END AS y, k > 0 AS is_filled
    FROM (SELECT *, unnest(range(gap)) AS k FROM nxt)
)
, targets AS (SELECT DISTINCT r.item, r.region FROM forecast_requests r
              WHERE r.region IS NOT NULL AND r.region <> 'National'
                AND EXISTS (SELECT 1 FROM panel p WHERE p.item = r.item AND p.region = r.region))
, last AS (SELECT f.item, f.region, max(f.ds) AS T, arg_max(f.y, f.ds) AS v FROM filled f
           JOIN targets t ON f.item = t.item AND f.region = t.region GROUP BY f.item, f.region)
, fs AS (SELECT DISTINCT * FROM forecast_store)
SELECT * FROM fs WHERE NOT EXISTS (SELECT 1 FROM targets t WHERE t.item = fs.item AND t.region = fs.region)
UNION ALL
SELECT item, region, 'Persistence', CAST(s AS INTEGER), T + CAST(s AS INTEGER), v, 0.95 * v, 1.05 * v, v, T
FROM last, unnest(range(1, 181)) u(s)
