-- The last attempt at each series of a run, counted by status and by error text.
WITH last AS (
    SELECT run_id, item, region, arg_max({'status': status, 'error': error}, status_no) AS s
    FROM forecast_status GROUP BY run_id, item, region
), texts AS (
    SELECT run_id, s.error AS error, count(*) AS n_series FROM last
    WHERE s.status IN ('skipped', 'failed') AND s.error IS NOT NULL GROUP BY run_id, s.error
), lists AS (
    SELECT run_id, list({'error': error, 'n_series': n_series} ORDER BY n_series DESC, error) AS errors FROM texts GROUP BY run_id
), counts AS (
    SELECT run_id, count(*) FILTER (WHERE s.status = 'ok') AS n_ok, count(*) FILTER (WHERE s.status = 'skipped') AS n_skipped,
           count(*) FILTER (WHERE s.status = 'failed') AS n_failed FROM last GROUP BY run_id
)
SELECT c.run_id, n_ok, n_skipped, n_failed, coalesce(errors, []) AS errors FROM counts c LEFT JOIN lists l ON l.run_id = c.run_id
