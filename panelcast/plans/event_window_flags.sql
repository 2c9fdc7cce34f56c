-- Days of the data span inside each distinct event's window, with offsets.
WITH valid AS (SELECT * FROM price_store WHERE region IS NOT NULL AND price > 0 AND isfinite(price))
, span AS (SELECT CAST(unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY)) AS DATE) AS ds FROM valid)
, ev AS (SELECT DISTINCT * FROM event_calendar)
, tagged AS (
    SELECT event, event_ds, CAST(k AS INTEGER) AS "offset", event_ds + CAST(k AS INTEGER) AS ds
    FROM (SELECT *, unnest(range(lower_window, upper_window + 1)) AS k FROM ev)
)
SELECT t.ds, t.event, t.event_ds, t."offset" FROM tagged t WHERE t.ds IN (SELECT ds FROM span)
