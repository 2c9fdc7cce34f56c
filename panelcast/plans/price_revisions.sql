-- Keys whose winning sheet price is new or differs from the clean store.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), cells AS (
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
, winners AS (
    SELECT ds, region, item, arg_max(price, (batch_no, sheet_idx, row_idx)) AS price,
           arg_max(batch_no, (batch_no, sheet_idx, row_idx)) AS batch_no
    FROM cand WHERE reason IS NULL GROUP BY ds, region, item
)
SELECT w.ds, w.region, w.item, p.price AS old_price, w.price AS new_price,
       CASE WHEN p.price IS NULL THEN 'added' ELSE 'revised' END AS change, w.batch_no
FROM winners w LEFT JOIN panel p ON w.ds = p.ds AND w.region = p.region AND w.item = p.item
WHERE p.price IS NULL OR p.price <> w.price
