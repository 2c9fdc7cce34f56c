-- Per day of the data span: any holiday and the number of distinct names.
WITH valid AS (SELECT * FROM price_store WHERE region IS NOT NULL AND price > 0 AND isfinite(price))
, span AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM valid)
, h AS (SELECT ds, count(DISTINCT holiday) AS n FROM public_holidays GROUP BY ds)
SELECT s.ds, h.n IS NOT NULL AS is_holiday, CAST(coalesce(h.n, 0) AS INTEGER) AS n_holidays
FROM span s LEFT JOIN h ON s.ds = h.ds
