-- National prices on each day of an event window, against the day before it opens.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), obs AS (
    SELECT item, 'National' AS region, ds, avg(price) AS y FROM panel GROUP BY item, ds
), nxt AS (
    SELECT item, region, ds, y, lead(y) OVER w AS ny, coalesce(lead(ds) OVER w - ds, 1) AS gap
    FROM obs WINDOW w AS (PARTITION BY item, region ORDER BY ds)
), filled AS (
    SELECT item, ds + CAST(k AS INTEGER) AS ds, CASE WHEN k = 0 THEN y ELSE y + (ny - y) * k / gap END AS y
    FROM (SELECT *, unnest(range(gap)) AS k FROM nxt)
), occurrences AS (
    SELECT event, event_ds, any_value(lower_window) AS lower_window, any_value(upper_window) AS upper_window
    FROM event_calendar GROUP BY event, event_ds
), days AS (
    SELECT *, unnest(range(lower_window, upper_window + 1)) AS k FROM occurrences
)
SELECT f.item, d.event, CAST(d.k AS INTEGER) AS "offset", avg(100 * f.y / b.y) AS mean_level, count(*) AS n_events
FROM days d
JOIN filled b ON b.ds = d.event_ds + d.lower_window - 1
JOIN filled f ON f.item = b.item AND f.ds = d.event_ds + CAST(d.k AS INTEGER)
GROUP BY f.item, d.event, d.k
