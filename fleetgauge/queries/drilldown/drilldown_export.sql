-- uses: requested_rows
SELECT request_id, concat(session_id, '_telemetry_window_', first_s, '_', last_s) AS export_name,
       t_s,
       nullif(event, '') AS event, voltage_v, temp_c, link_q, cpu_load_pct, current_a, fail_reason
FROM requested_rows
WHERE event IS DISTINCT FROM 'OK' OR NOT important_only
