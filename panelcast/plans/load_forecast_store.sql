-- Distinct stored forecasts with the current run (highest run_id) attached.
WITH fs AS (SELECT DISTINCT * FROM forecast_store)
, run AS (SELECT * FROM run_manifests ORDER BY run_id DESC LIMIT 1)
SELECT s.item, s.region, s.model, s.step, s.ds, s.yhat, s.yhat_lower, s.yhat_upper, s.last_y, s.last_ds,
       r.run_id, r.model AS run_model, r.last_data_date
FROM fs s, run r
