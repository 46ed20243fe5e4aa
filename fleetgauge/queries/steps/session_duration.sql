SELECT session_id, max(t_s) + 1 AS duration_s FROM telemetry GROUP BY session_id
