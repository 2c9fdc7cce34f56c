-- Calendar day of each sheet row's date cell and whether it had a time.
SELECT sheet_row_id, CAST(ds_raw AS DATE) AS ds, ds_raw <> CAST(CAST(ds_raw AS DATE) AS TIMESTAMP) AS had_time
FROM price_sheets
