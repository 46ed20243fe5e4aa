WITH readings AS (
    SELECT row_no, sensor, CASE WHEN isfinite(value) THEN value END AS value,
           CASE WHEN event = 'FAIL' THEN 'FAIL' WHEN event LIKE 'WARN%' THEN 'WARN' ELSE 'OK' END
               AS bucket
    FROM (SELECT *, row_number() OVER (ORDER BY session_id, t_s, received_at) AS row_no
        FROM telemetry)
    UNPIVOT INCLUDE NULLS (value FOR sensor IN (voltage_v, current_a, temp_c, cpu_load_pct, link_q))
), paired AS (
    SELECT a.bucket, a.sensor AS sensor_a, b.sensor AS sensor_b, a.value + 0 * b.value AS x,
           b.value + 0 * a.value AS y
    FROM readings a JOIN readings b ON a.row_no = b.row_no AND a.sensor < b.sensor
)
SELECT bucket, sensor_a, sensor_b, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM paired
GROUP BY 1, 2, 3
