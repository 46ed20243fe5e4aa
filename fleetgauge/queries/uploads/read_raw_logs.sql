-- uses: typed_lines
SELECT file_path, session_id, t_s, voltage_v, current_a, temp_c, cpu_load_pct, link_q, event,
       fail_reason, extras
FROM typed_lines
WHERE fault IS NULL
