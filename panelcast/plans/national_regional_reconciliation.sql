-- Regional forecasts rescaled so their daily mean equals the national forecast.
WITH fs AS (SELECT DISTINCT * FROM forecast_store)
, nat AS (SELECT item, ds, yhat AS nat FROM fs WHERE region = 'National')
, reg AS (SELECT r.item, r.region, r.ds, r.yhat, n.nat, avg(r.yhat) OVER (PARTITION BY r.item, r.ds) AS m
          FROM fs r JOIN nat n ON r.item = n.item AND r.ds = n.ds WHERE r.region <> 'National')
SELECT item, region, ds, yhat, CASE WHEN m = 0 THEN 1.0 ELSE nat / m END AS factor,
       yhat * CASE WHEN m = 0 THEN 1.0 ELSE nat / m END AS reconciled
FROM reg
