-- uses: read_raw_logs raw_line_faults
SELECT file_path, count(t_s) AS rows_loaded,
       (SELECT count(*) FROM raw_line_faults q WHERE q.file_path = f.file_path) AS bad_lines,
       count(DISTINCT session_id) AS sessions, count(*) FILTER (event = 'FAIL') AS fail_rows,
       5 * count(t_s) - count(voltage_v) - count(current_a) - count(temp_c) - count(cpu_load_pct)
           - count(link_q) AS missing_readings,
       min(t_s) AS t_min, max(t_s) AS t_max
FROM log_files f LEFT JOIN read_raw_logs USING (file_path)
WHERE file_name GLOB 'S*.csv'
GROUP BY file_path
