WITH warned AS (
    SELECT *, t_s - lag(t_s) OVER (PARTITION BY session_id ORDER BY t_s) > 10 AS opens
    FROM telemetry
    WHERE event LIKE 'WARN%'
), chained AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY t_s) AS burst
    FROM warned
)
SELECT session_id, min(t_s) AS start_s, max(t_s) AS end_s, count(DISTINCT t_s) AS warn_seconds,
       string_agg(DISTINCT event, ',' ORDER BY event) AS warnings
FROM chained
GROUP BY session_id, burst
