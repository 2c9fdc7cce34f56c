-- One-row summary of the clean panel.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
SELECT count(*) AS n_rows, count(DISTINCT item) AS n_items, count(DISTINCT region) AS n_regions,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM panel
