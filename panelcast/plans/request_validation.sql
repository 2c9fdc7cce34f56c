-- The first reason each distinct request cannot be served, or none.
WITH valid AS (SELECT * FROM price_store WHERE region IS NOT NULL AND price > 0 AND isfinite(price)), req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at) AS _r FROM forecast_requests)
    WHERE _r = 1
)
SELECT request_id, reason IS NULL AS is_valid, reason FROM (
    SELECT request_id,
        CASE WHEN item IS NULL OR region IS NULL THEN 'missing_key'
             WHEN horizon IS NULL OR horizon < 1 OR horizon > 180 THEN 'bad_horizon'
             WHEN model IS NULL OR replace(lower(model), ' ', '') NOT IN
                  ('prophet', 'lightgbm', 'lgbm', 'xgboost', 'xgb', 'ensemble', 'auto') THEN 'unknown_model'
             WHEN item NOT IN (SELECT item FROM valid) THEN 'unknown_series'
             WHEN region <> 'National' AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.item = r.item AND v.region = r.region)
                  THEN 'unknown_series'
        END AS reason
    FROM req r
)
