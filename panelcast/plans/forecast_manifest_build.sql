-- Manifest of the forecast store as it stands for model LightGBM.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
, fp AS (SELECT substring(md5(strftime(min(ds), '%Y-%m-%d 00:00:00') || strftime(max(ds), '%Y-%m-%d 00:00:00')
                 || CAST(count(*) AS VARCHAR) || CAST(count(DISTINCT item) AS VARCHAR)), 1, 12) AS data_fingerprint, max(ds) AS last_data_date FROM panel)
, fs AS (SELECT DISTINCT * FROM forecast_store)
, c AS (SELECT count(*) AS n_rows, count(DISTINCT item) AS n_items, count(DISTINCT region) AS n_regions FROM fs)
SELECT 'LightGBM' AS model, fp.data_fingerprint, fp.last_data_date, TIMESTAMP '2026-03-01 06:00:00' AS generated_at,
       c.n_rows, c.n_items, c.n_regions
FROM fp, c
