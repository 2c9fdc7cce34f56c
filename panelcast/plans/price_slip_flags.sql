-- Prices at least five times off the median of the 15 observations around them in their series.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
, med AS (
    SELECT ds, region, item, price,
           median(price) OVER (PARTITION BY item, region ORDER BY ds ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING) AS neighbour_median
    FROM panel
)
SELECT ds, region, item, price, neighbour_median, price / neighbour_median AS ratio,
       CASE WHEN price / neighbour_median >= 5.0 THEN 'high' ELSE 'low' END AS slip
FROM med WHERE price / neighbour_median >= 5.0 OR price / neighbour_median <= 1.0 / 5.0
