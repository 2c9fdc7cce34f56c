-- Cell text parsed as a number when the whole text is a plain decimal.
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
SELECT sheet_row_id, item, price_text, price FROM cand
