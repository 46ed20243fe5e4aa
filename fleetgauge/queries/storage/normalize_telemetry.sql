SELECT session_id, t_s,
       CASE WHEN isfinite(voltage_v) THEN voltage_v END AS voltage_v,
       CASE WHEN isfinite(current_a) THEN current_a END AS current_a,
       CASE WHEN isfinite(temp_c) THEN temp_c END AS temp_c,
       CASE WHEN isfinite(cpu_load_pct) THEN cpu_load_pct END AS cpu_load_pct,
       CASE WHEN isfinite(link_q) THEN link_q END AS link_q,
       nullif(event, '') AS event, coalesce(fail_reason, '') AS fail_reason, received_at
FROM telemetry
