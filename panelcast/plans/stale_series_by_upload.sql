-- Each upload's store compared with the one before it, key by key, for every stored series.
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
, batches AS (SELECT DISTINCT batch_no FROM price_sheets)
, states AS (
    SELECT ds, region, item, 0 AS batch_no, price, -1 AS turn FROM panel
    UNION ALL SELECT ds, region, item, batch_no, price, batch_no FROM own
), compared AS (
    SELECT b.batch_no, s.ds, s.region, s.item,
           arg_max(s.price, s.turn) AS after,
           arg_max(s.price, s.turn) FILTER (WHERE s.turn < b.batch_no) AS before
    FROM batches b JOIN states s ON s.turn <= b.batch_no
    GROUP BY b.batch_no, s.ds, s.region, s.item
), series AS (
    SELECT item, region, max(last_ds) AS last_ds FROM forecast_store GROUP BY item, region
), judged AS (
    SELECT c.batch_no, s.item, s.region, s.last_ds, c.ds,
           count(*) FILTER (WHERE c.before IS DISTINCT FROM c.after) AS changed,
           count(c.before) AS known
    FROM series s JOIN compared c ON c.item = s.item AND (c.region = s.region OR s.region = 'National')
    GROUP BY c.batch_no, s.item, s.region, s.last_ds, c.ds
)
SELECT batch_no, item, region, last_ds,
       CAST(coalesce(sum(changed) FILTER (WHERE ds <= last_ds), 0) AS BIGINT) AS n_corrected,
       count(*) FILTER (WHERE ds > last_ds AND known = 0) AS n_new_days
FROM judged GROUP BY batch_no, item, region, last_ds
HAVING n_corrected > 0 OR n_new_days > 0
