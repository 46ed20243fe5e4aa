-- uses: latest
WITH failing AS (
    SELECT *, t_s - lag(t_s) OVER (PARTITION BY session_id ORDER BY t_s) > 10 AS opens
    FROM (SELECT *, max(t_s) OVER (PARTITION BY session_id) AS t_max FROM latest)
    WHERE event = 'FAIL'
), chained AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY session_id ORDER BY t_s) AS spell
    FROM failing
)
SELECT session_id, min(t_s) AS start_s, max(t_s) AS end_s, count(*) AS fail_seconds,
       arg_min(fail_reason, t_s) AS first_reason, arg_max(fail_reason, t_s) AS last_reason,
       t_max - max(t_s) AS flew_on_s
FROM chained
GROUP BY session_id, t_max, spell
