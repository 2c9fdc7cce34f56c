-- Every stored step per series with text dates and half-even whole values.
WITH fs AS (SELECT DISTINCT * FROM forecast_store)
SELECT item, region, step, strftime(ds, '%d %b %Y') AS date_text,
       CAST(round_even(yhat, 0) AS BIGINT) AS forecast, CAST(round_even(yhat_lower, 0) AS BIGINT) AS lower,
       CAST(round_even(yhat_upper, 0) AS BIGINT) AS upper
FROM fs
