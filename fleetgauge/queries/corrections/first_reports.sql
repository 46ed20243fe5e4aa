-- Each session's earliest reported failure.
SELECT session_id, fail_t AS reported_t, coalesce(reason, '') AS reported_reason
FROM failure_reports
WHERE fail_t IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY fail_t, report_id) = 1
