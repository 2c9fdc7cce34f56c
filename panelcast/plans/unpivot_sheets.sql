-- One row per non-null item cell of each sheet row, text unchanged.
SELECT sheet_row_id, batch_no, sheet_idx, row_idx, region, ds_raw, item, price_text
FROM (UNPIVOT price_sheets ON rice_medium, rice_premium, rice_broken, sugar_white, cooking_oil_bulk, cooking_oil_pack, wheat_flour, soybean_imported, corn_dry, shallot, garlic, chili_red_curly, chili_bird_red, chili_bird_green, tomato, egg_chicken, chicken_broiler, beef_fresh, beef_frozen, fish_mackerel, fish_milkfish, salt_iodized, cassava, potato, tempeh_block INTO NAME item VALUE price_text)
