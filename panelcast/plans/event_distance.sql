-- Signed days to the nearest distinct event day, ties to the earlier.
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
    SELECT item, region, ds + CAST(k AS INTEGER) AS ds,
           CASE WHEN k = 0 THEN y ELSE y + (ny - y) * k / gap END AS y, k > 0 AS is_filled
    FROM (SELECT *, unnest(range(gap)) AS k FROM nxt)
), ev AS (SELECT event_ds, min(event) AS event FROM event_calendar GROUP BY event_ds)
, days AS (SELECT DISTINCT ds FROM filled)
, near AS (
    SELECT d.ds, CAST(d.ds - arg_min(e.event_ds, (abs(d.ds - e.event_ds), e.event_ds)) AS INTEGER) AS event_distance,
           arg_min(e.event, (abs(d.ds - e.event_ds), e.event_ds)) AS nearest_event
    FROM days d, ev e GROUP BY d.ds
)
SELECT f.item, f.ds, n.event_distance, n.nearest_event FROM filled f JOIN near n ON f.ds = n.ds
