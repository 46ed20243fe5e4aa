SELECT session_id, count(*) AS rows_total FROM telemetry GROUP BY session_id
