-- uses: requested_rows
SELECT request_id, session_id, t_s, event,
       CASE WHEN event = 'FAIL' THEN 'FAIL' WHEN event LIKE 'WARN%' THEN 'WARN' ELSE 'OK' END
           AS bucket,
       fail_marker_t
FROM requested_rows
