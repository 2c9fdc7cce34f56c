-- The current run's stored fingerprint against the one of the current data.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
)
, fp AS (SELECT substring(md5(strftime(min(ds), '%Y-%m-%d 00:00:00') || strftime(max(ds), '%Y-%m-%d 00:00:00')
                 || CAST(count(*) AS VARCHAR) || CAST(count(DISTINCT item) AS VARCHAR)), 1, 12) AS current_fingerprint FROM panel)
, run AS (SELECT * FROM run_manifests ORDER BY run_id DESC LIMIT 1)
SELECT r.run_id, r.model, r.data_fingerprint AS stored_fingerprint, fp.current_fingerprint,
       coalesce(r.data_fingerprint = fp.current_fingerprint, false) AS is_fresh
FROM fp LEFT JOIN run r ON true
