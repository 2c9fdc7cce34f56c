-- The current store compared with the one that leaves out each upload in turn.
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
, own AS (
    SELECT ds, region, item, batch_no, arg_max(price, (sheet_idx, row_idx)) AS price
    FROM cand WHERE reason IS NULL GROUP BY ds, region, item, batch_no
)
, states AS (
    SELECT ds, region, item, price, -1 AS turn FROM panel
    UNION ALL SELECT ds, region, item, price, batch_no FROM own
), now AS (
    SELECT ds, region, item, arg_max(price, turn) AS price FROM states GROUP BY ds, region, item
), batches AS (SELECT DISTINCT batch_no FROM price_sheets)
, without AS (
    SELECT b.batch_no, s.ds, s.region, s.item, arg_max(s.price, s.turn) AS price
    FROM batches b JOIN states s ON s.turn <> b.batch_no GROUP BY b.batch_no, s.ds, s.region, s.item
)
SELECT b.batch_no, n.ds, n.region, n.item, n.price, w.price AS restored_price,
       CASE WHEN w.price IS NULL THEN 'removed' ELSE 'restored' END AS change
FROM batches b CROSS JOIN now n
LEFT JOIN without w ON w.batch_no = b.batch_no AND w.ds = n.ds AND w.region = n.region AND w.item = n.item
WHERE w.price IS DISTINCT FROM n.price
