-- uses: metrics_export focus_windows delivered
SELECT session_id, risk_class, reliability_score, win_start, win_end, fail_t AS fail_marker_t,
       t_s, event,
       CASE WHEN event = 'FAIL' THEN 'FAIL' WHEN event LIKE 'WARN%' THEN 'WARN' ELSE 'OK' END
           AS bucket,
       count(*) OVER (PARTITION BY session_id, event) AS event_rows,
       voltage_v, temp_c, link_q
FROM delivered JOIN focus_windows USING (session_id) JOIN metrics_export USING (session_id)
WHERE t_s BETWEEN win_start AND win_end
