SELECT session_id, min(t_s) AS t_min, max(t_s) AS t_max, min(t_s) FILTER (event = 'FAIL') AS fail_t,
       greatest(t_min, coalesce(fail_t - 60, t_max - 120)) AS win_start,
       least(t_max, coalesce(fail_t + 60, t_max)) AS win_end
FROM telemetry
GROUP BY session_id
