-- Stored rows with a region and a finite price above zero.
SELECT row_no, ds, region, item, price FROM price_store
WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
