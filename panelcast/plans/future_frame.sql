-- The 180 days after each series' last observed day, with calendar and event columns.
WITH panel AS (
    SELECT ds, region, item, arg_max(price, row_no) AS price
    FROM price_store
    WHERE region IS NOT NULL AND price > 0 AND isfinite(price)
    GROUP BY ds, region, item
), obs AS (
    SELECT item, region, ds, price AS y FROM panel WHERE region <> 'National'
    UNION ALL
    SELECT item, 'National' AS region, ds, avg(price) AS y FROM panel GROUP BY item, ds
)
, last AS (SELECT item, region, max(ds) AS last_ds FROM obs GROUP BY item, region)
, fut AS (SELECT item, region, CAST(step AS INTEGER) AS step, last_ds + CAST(step AS INTEGER) AS ds
          FROM (SELECT *, unnest(range(1, 181)) AS step FROM last))
, ev AS (SELECT event_ds, min(event) AS event FROM event_calendar GROUP BY event_ds)
, days AS (SELECT DISTINCT ds FROM fut)
, near AS (
    SELECT d.ds, CAST(d.ds - arg_min(e.event_ds, (abs(d.ds - e.event_ds), e.event_ds)) AS INTEGER) AS event_distance
    FROM days d, ev e GROUP BY d.ds
)
SELECT f.item, f.region, f.step, f.ds, CAST(isodow(f.ds) - 1 AS INTEGER) AS dayofweek,
       CAST(weekofyear(f.ds) AS INTEGER) AS weekofyear, CAST(year(f.ds) AS INTEGER) AS year, n.event_distance
FROM fut f JOIN near n ON f.ds = n.ds
