-- uses: delivered focus_windows
SELECT session_id, concat(session_id, '_telemetry_window_', win_start, '_', win_end) AS export_name,
       t_s, nullif(event, '') AS event, voltage_v, temp_c, link_q, cpu_load_pct, current_a,
       fail_reason
FROM delivered JOIN focus_windows USING (session_id)
WHERE t_s BETWEEN win_start AND win_end AND event IS DISTINCT FROM 'OK'
