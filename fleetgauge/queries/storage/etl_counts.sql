SELECT count(*) AS telemetry_rows, count(DISTINCT session_id) AS sessions FROM telemetry
