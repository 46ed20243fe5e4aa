-- uses: delivered second_offsets first_reports
WITH shifted AS (
    SELECT session_id, t_s, received_at, voltage_v + coalesce(voltage_delta, 0) AS volts,
           current_a + coalesce(current_delta, 0) AS amps,
           temp_c + coalesce(temp_delta, 0) AS degrees,
           cpu_load_pct + coalesce(cpu_delta, 0) AS cpu, link_q + coalesce(link_delta, 0) AS link
    FROM delivered LEFT JOIN second_offsets USING (session_id, t_s)
)
SELECT session_id, t_s,
       CASE WHEN volts IS NOT NULL THEN least(greatest(volts, 12), 16.8e0) END AS voltage_v,
       CASE WHEN amps IS NOT NULL THEN least(greatest(amps, 5), 35) END AS current_a,
       CASE WHEN degrees IS NOT NULL THEN least(greatest(degrees, 20), 110) END AS temp_c,
       CASE WHEN cpu IS NOT NULL THEN least(greatest(cpu, 10), 95) END AS cpu_load_pct,
       CASE WHEN link IS NOT NULL THEN least(greatest(link, 0), 1) END AS link_q,
       CASE WHEN t_s >= reported_t THEN 'FAIL' WHEN temp_c > 85 THEN 'WARN_TEMP'
            WHEN link_q < 0.45e0 THEN 'WARN_LINK' WHEN voltage_v < 13.2e0 THEN 'WARN_BATTERY'
            ELSE 'OK' END AS event,
       CASE WHEN t_s >= reported_t THEN reported_reason ELSE '' END AS fail_reason,
       received_at
FROM shifted LEFT JOIN first_reports USING (session_id)
