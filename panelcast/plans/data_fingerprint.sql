-- The 12-digit fingerprint of the clean panel: day span, rows and items.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), agg AS (
    SELECT min(ds) AS min_ds, max(ds) AS max_ds, count(*) AS n_rows, count(DISTINCT item) AS n_items FROM panel
)
SELECT *, substring(md5(strftime(min_ds, '%Y-%m-%d 00:00:00') || strftime(max_ds, '%Y-%m-%d 00:00:00')
                        || CAST(n_rows AS VARCHAR) || CAST(n_items AS VARCHAR)), 1, 12) AS fingerprint
FROM agg
