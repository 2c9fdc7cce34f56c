-- Stored rows of each servable request's series with step up to its horizon.
WITH fs AS (SELECT DISTINCT * FROM forecast_store), req AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY requested_at) AS _r FROM forecast_requests)
    WHERE _r = 1
)
SELECT r.request_id, s.item, s.region, s.model, s.step, s.ds, s.yhat, s.yhat_lower, s.yhat_upper
FROM req r JOIN fs s ON r.item = s.item AND r.region = s.region AND s.step <= r.horizon
WHERE r.item IS NOT NULL AND r.region IS NOT NULL AND r.horizon BETWEEN 1 AND 180
