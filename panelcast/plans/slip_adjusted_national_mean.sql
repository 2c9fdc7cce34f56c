-- Prices five or more times off the median of the three observations on either side are replaced by it.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY item, region ORDER BY ds) AS k FROM panel
), medians AS (
    SELECT a.item, a.region, a.ds, a.price, median(b.price) AS m
    FROM numbered a LEFT JOIN numbered b ON b.item = a.item AND b.region = a.region AND b.k BETWEEN a.k - 3 AND a.k + 3 AND b.k <> a.k
    GROUP BY ALL
), adjusted AS (
    SELECT *, coalesce(price >= 5 * m OR 5 * price <= m, false) AS is_slip FROM medians
)
SELECT item, ds, avg(CASE WHEN is_slip THEN m ELSE price END) AS y, avg(price) AS raw_y,
       avg(CASE WHEN is_slip THEN m ELSE price END) - avg(price) AS change, count(*) FILTER (WHERE is_slip) AS n_slips
FROM adjusted GROUP BY item, ds
