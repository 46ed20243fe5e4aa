WITH timed AS (
    SELECT *, coalesce(started_at + to_seconds(t_s), received_at) AS moment
    FROM telemetry LEFT JOIN flight_register USING (session_id)
), windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, moment) - to_minutes(unnest([0, 5])) AS window_start
    FROM timed
    WHERE received_at <= moment + INTERVAL 1 HOUR
)
SELECT window_start, count(*) AS rows_total, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (event LIKE 'WARN%') AS warn_rows,
       count(DISTINCT session_id) FILTER (event = 'FAIL') AS failing_sessions,
       warn_rows / rows_total AS warning_density
FROM windowed
GROUP BY window_start
