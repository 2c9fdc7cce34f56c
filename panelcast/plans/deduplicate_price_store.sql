-- Valid stored rows, one per key: the greatest row_no.
SELECT ds, region, item, arg_max(price, row_no) AS price, max(row_no) AS row_no
FROM price_store WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
GROUP BY ds, region, item
