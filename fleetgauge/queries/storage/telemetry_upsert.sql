-- uses: latest loaded_rows
SELECT session_id, t_s, voltage_v, current_a, temp_c, cpu_load_pct, link_q, event, fail_reason,
       CASE WHEN file_path IS NULL THEN 'kept'
            WHEN count(received_at) OVER (PARTITION BY session_id, t_s) > 0 THEN 'updated'
            ELSE 'inserted' END AS outcome,
       file_path
FROM (FROM latest UNION ALL BY NAME FROM loaded_rows)
QUALIFY row_number() OVER (
    PARTITION BY session_id, t_s ORDER BY landed_at DESC NULLS LAST, file_path DESC) = 1
