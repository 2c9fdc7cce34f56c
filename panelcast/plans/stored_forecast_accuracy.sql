-- Stored forecasts scored against the merged actuals of later uploads.
WITH cells AS (
    UNPIVOT price_sheets ON rice_medium, rice_premium, rice_broken, sugar_white, cooking_oil_bulk, cooking_oil_pack, wheat_flour, soybean_imported, corn_dry, shallot, garlic, chili_red_curly, chili_bird_red, chili_bird_green, tomato, egg_chicken, chicken_broiler, beef_fresh, beef_frozen, fish_mackerel, fish_milkfish, salt_iodized, cassava, potato, tempeh_block INTO NAME item VALUE price_text
), cand AS (
    SELECT *, CAST(ds_raw AS DATE) AS ds,
           CASE WHEN regexp_matches(price_text, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN TRY_CAST(price_text AS DOUBLE) END AS price,
           CASE WHEN ds_raw IS NULL THEN 'null_date'
                WHEN region IS NULL THEN 'null_region'
                WHEN region = 'National' THEN 'national_label'
                WHEN NOT regexp_matches(price_text, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN 'unparseable'
                WHEN NOT isfinite(TRY_CAST(price_text AS DOUBLE)) THEN 'not_finite'
                WHEN TRY_CAST(price_text AS DOUBLE) <= 0 THEN 'not_positive'
           END AS reason
    FROM cells
)
, merged AS (
    SELECT ds, region, item, price, 0 AS src, row_no AS a, 0 AS b, 0 AS c FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    UNION ALL
    SELECT ds, region, item, price, 1, batch_no, sheet_idx, row_idx FROM cand WHERE reason IS NULL
)
, store AS (SELECT ds, region, item, arg_max(price, (src, a, b, c)) AS price FROM merged GROUP BY ds, region, item)
, actual AS (
    SELECT item, region, ds, price AS y FROM store
    UNION ALL
    SELECT item, 'National', ds, avg(price) FROM store GROUP BY item, ds
), fs AS (SELECT DISTINCT * FROM forecast_store)
SELECT s.item, s.region, s.model, count(*) AS n_days,
       100.0 * avg(CASE WHEN a.y <> 0 THEN abs((a.y - s.yhat) / a.y) END) AS mape,
       sqrt(avg((a.y - s.yhat) * (a.y - s.yhat))) AS rmse, avg(abs(a.y - s.yhat)) AS mae,
       100.0 * avg(CASE WHEN s.yhat_lower <= a.y AND a.y <= s.yhat_upper THEN 1.0 ELSE 0.0 END) AS coverage
FROM fs s JOIN actual a ON s.item = a.item AND s.region = a.region AND s.ds = a.ds
GROUP BY s.item, s.region, s.model
