-- uses: delivered
SELECT session_id, t_s, received_at,
       CASE WHEN d.voltage_v IS NOT NULL THEN least(greatest(d.voltage_v, 12), 16.8e0) END
           AS voltage_v,
       CASE WHEN d.current_a IS NOT NULL THEN least(greatest(d.current_a, 5), 35) END AS current_a,
       CASE WHEN d.temp_c IS NOT NULL THEN least(greatest(d.temp_c, 20), 110) END AS temp_c,
       CASE WHEN d.cpu_load_pct IS NOT NULL THEN least(greatest(d.cpu_load_pct, 10), 95) END
           AS cpu_load_pct,
       CASE WHEN d.link_q IS NOT NULL THEN least(greatest(d.link_q, 0), 1) END AS link_q,
       len([inside FOR inside IN [
           d.voltage_v BETWEEN 12 AND 16.8e0, d.current_a BETWEEN 5 AND 35,
           d.temp_c BETWEEN 20 AND 110,
           d.cpu_load_pct BETWEEN 10 AND 95, d.link_q BETWEEN 0 AND 1
       ] IF NOT inside]) AS clamped
FROM delivered d
