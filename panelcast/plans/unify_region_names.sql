-- Spellings that are equal in lower case and with single blanks name one region.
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
, prices AS (
    SELECT ds, region, item FROM merged GROUP BY ds, region, item
), plain AS (
    SELECT spelling, trim(regexp_replace(lower(spelling), '[\s\p{Z}\x1c-\x1f\x85]+', ' ', 'g')) AS name,
           bool_or(located) AS located, sum(n) AS n
    FROM (SELECT region AS spelling, false AS located, 1 AS n FROM prices UNION ALL SELECT region, true, 0 FROM region_coords)
    GROUP BY spelling
), clashes AS (
    SELECT p.region AS spelling, count(*) AS n
    FROM prices p JOIN plain a ON a.spelling = p.region
    WHERE EXISTS (SELECT 1 FROM prices q JOIN plain b ON b.spelling = q.region
                  WHERE b.name = a.name AND q.region <> p.region AND q.ds = p.ds AND q.item = p.item)
    GROUP BY p.region
)
SELECT p.spelling, first_value(p.spelling) OVER (PARTITION BY name ORDER BY p.n DESC, p.spelling) AS region,
       CAST(p.n AS BIGINT) AS n_prices, coalesce(c.n, 0) AS n_clashes, bool_or(located) OVER (PARTITION BY name) AS has_coords
FROM plain p LEFT JOIN clashes c ON c.spelling = p.spelling WHERE name NOT IN ('', 'national')
