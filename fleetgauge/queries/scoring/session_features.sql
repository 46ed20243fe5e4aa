-- Each session's outcome and ratios over all delivered rows.
-- uses: delivered
SELECT session_id, max(t_s) + 1 AS duration_s,
       (count(*) FILTER (event = 'FAIL') > 0)::BIGINT AS had_fail,
       coalesce(first(fail_reason ORDER BY t_s, fail_reason) FILTER (event = 'FAIL'), '')
           AS fail_reason,
       min(t_s) FILTER (event = 'FAIL') AS first_fail_t_s,
       '' AS generated_at,
       count(*) AS rows_total,
       count(*) FILTER (event LIKE 'WARN%') / count(*) AS warning_density,
       count(*) FILTER (voltage_v < 13.2e0) / count(*) AS battery_sag_pct,
       count(*) FILTER (link_q < 0.45e0) / count(*) AS link_drop_pct,
       count(*) FILTER (temp_c > 85) / count(*) AS overheat_pct,
       first_fail_t_s AS time_to_first_fail_s
FROM delivered
GROUP BY session_id
