-- The summed offsets of each sensor at every logged second that has any.
SELECT s.session_id, t_s, count(*) FILTER (sensor = 'link_q') AS link_offsets,
       sum(delta) FILTER (sensor = 'voltage_v') AS voltage_delta,
       sum(delta) FILTER (sensor = 'current_a') AS current_delta,
       sum(delta) FILTER (sensor = 'temp_c') AS temp_delta,
       sum(delta) FILTER (sensor = 'cpu_load_pct') AS cpu_delta,
       sum(delta) FILTER (sensor = 'link_q') AS link_delta
FROM (SELECT DISTINCT session_id, t_s FROM telemetry) s
JOIN sensor_offsets o ON s.session_id = o.session_id AND start_s <= t_s AND t_s < end_s
WHERE isfinite(delta)
GROUP BY ALL
