-- Typed model names mapped to the known forecasters or an error.
WITH x AS (SELECT 1), req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at) AS _r FROM forecast_requests)
    WHERE _r = 1
)
SELECT request_id, model AS raw, CASE replace(lower(model), ' ', '') WHEN 'prophet' THEN 'Prophet' WHEN 'lightgbm' THEN 'LightGBM'
            WHEN 'lgbm' THEN 'LightGBM' WHEN 'xgboost' THEN 'XGBoost' WHEN 'xgb' THEN 'XGBoost'
            WHEN 'ensemble' THEN 'Ensemble' WHEN 'auto' THEN 'auto' END AS resolved,
       CASE WHEN (CASE replace(lower(model), ' ', '') WHEN 'prophet' THEN 'Prophet' WHEN 'lightgbm' THEN 'LightGBM'
            WHEN 'lgbm' THEN 'LightGBM' WHEN 'xgboost' THEN 'XGBoost' WHEN 'xgb' THEN 'XGBoost'
            WHEN 'ensemble' THEN 'Ensemble' WHEN 'auto' THEN 'auto' END) IS NULL THEN 'unknown model' END AS error
FROM req
