-- Per stored series: last actual against the forecast at the greatest step up to 60.
WITH fs AS (SELECT DISTINCT * FROM forecast_store)
, fin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item, region ORDER BY step DESC) AS rn
                         FROM fs WHERE step <= 60) WHERE rn = 1)
SELECT item, region, last_y, last_ds, ds AS final_ds, yhat AS final_yhat, yhat_lower AS final_lower,
       yhat_upper AS final_upper, yhat - last_y AS delta,
       CASE WHEN last_y = 0 THEN 0.0 ELSE 100.0 * (yhat - last_y) / last_y END AS change_pct,
       CASE WHEN yhat - last_y > 0 THEN 'up' WHEN yhat - last_y < 0 THEN 'down' ELSE 'flat' END AS direction
FROM fin
