-- uses: session_features first_reports
SELECT session_id, first_fail_t_s AS logged_t,
       CASE WHEN had_fail = 1 THEN fail_reason END AS logged_reason, reported_t, reported_reason,
       reported_t - first_fail_t_s AS offset_s,
       CASE WHEN reported_t IS NULL THEN 'unreported' WHEN had_fail IS NULL THEN 'no_telemetry'
            WHEN had_fail = 0 THEN 'not_logged'
            WHEN fail_reason = reported_reason THEN 'same_reason'
            ELSE 'other_reason' END AS status
FROM session_features FULL JOIN first_reports USING (session_id)
WHERE had_fail = 1 OR reported_t IS NOT NULL
