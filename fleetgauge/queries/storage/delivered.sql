-- Every delivered row, with NaN as null and a null reason as ''.
SELECT session_id, t_s,
       CASE WHEN NOT isnan(voltage_v) THEN voltage_v END AS voltage_v,
       CASE WHEN NOT isnan(current_a) THEN current_a END AS current_a,
       CASE WHEN NOT isnan(temp_c) THEN temp_c END AS temp_c,
       CASE WHEN NOT isnan(cpu_load_pct) THEN cpu_load_pct END AS cpu_load_pct,
       CASE WHEN NOT isnan(link_q) THEN link_q END AS link_q,
       event, coalesce(fail_reason, '') AS fail_reason, received_at
FROM telemetry
