-- uses: delivered
SELECT report_id, r.session_id, fail_t, count(DISTINCT t_s) AS seconds_seen,
       count(DISTINCT t_s) FILTER (event LIKE 'WARN%') AS warn_seconds,
       min(t_s) FILTER (event = 'FAIL') AS first_logged_fail_t, min(voltage_v) AS min_voltage_v,
       min(link_q) AS min_link_q, max(temp_c) AS max_temp_c
FROM failure_reports r
LEFT JOIN delivered d ON r.session_id = d.session_id AND t_s::HUGEINT - fail_t BETWEEN -60 AND 60
WHERE fail_t IS NOT NULL
GROUP BY 1, 2, 3
