-- uses: focus_windows delivered
SELECT session_id, floor(t_s / 60)::BIGINT AS flight_minute, count(*) AS rows_rolled,
       max(t_s) AS last_t_s,
       count(*) FILTER (event = 'FAIL') AS fail_rows,
       count(*) FILTER (event LIKE 'WARN%') AS warn_rows,
       count(*) FILTER (voltage_v < 13.2e0) AS battery_sag_rows,
       count(*) FILTER (link_q < 0.45e0) AS link_drop_rows,
       count(*) FILTER (temp_c > 85) AS overheat_rows,
       min(voltage_v) FILTER (isfinite(voltage_v)) AS min_voltage_v,
       avg(voltage_v) FILTER (isfinite(voltage_v)) AS mean_voltage_v,
       max(voltage_v) FILTER (isfinite(voltage_v)) AS max_voltage_v,
       min(current_a) FILTER (isfinite(current_a)) AS min_current_a,
       avg(current_a) FILTER (isfinite(current_a)) AS mean_current_a,
       max(current_a) FILTER (isfinite(current_a)) AS max_current_a,
       min(temp_c) FILTER (isfinite(temp_c)) AS min_temp_c,
       avg(temp_c) FILTER (isfinite(temp_c)) AS mean_temp_c,
       max(temp_c) FILTER (isfinite(temp_c)) AS max_temp_c,
       min(cpu_load_pct) FILTER (isfinite(cpu_load_pct)) AS min_cpu_load_pct,
       avg(cpu_load_pct) FILTER (isfinite(cpu_load_pct)) AS mean_cpu_load_pct,
       max(cpu_load_pct) FILTER (isfinite(cpu_load_pct)) AS max_cpu_load_pct,
       min(link_q) FILTER (isfinite(link_q)) AS min_link_q,
       avg(link_q) FILTER (isfinite(link_q)) AS mean_link_q,
       max(link_q) FILTER (isfinite(link_q)) AS max_link_q
FROM delivered JOIN focus_windows USING (session_id)
WHERE received_at < '2025-01-01' AND t_s NOT BETWEEN win_start AND win_end
GROUP BY session_id, flight_minute
