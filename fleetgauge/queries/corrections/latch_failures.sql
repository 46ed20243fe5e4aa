-- uses: first_reports
SELECT session_id, t_s, received_at,
       CASE WHEN t_s >= reported_t THEN 'FAIL' ELSE event END AS event,
       CASE WHEN t_s >= reported_t THEN reported_reason ELSE '' END AS fail_reason
FROM telemetry LEFT JOIN first_reports USING (session_id)
