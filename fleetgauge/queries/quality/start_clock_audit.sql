SELECT session_id, started_at,
       min(epoch_us(received_at) - epoch_us(started_at) - t_s * 1000000) / 1e6 AS lag_s,
       CASE WHEN lag_s IS NULL THEN 'unknown' WHEN lag_s < 0 THEN 'ahead'
            WHEN lag_s > 5 THEN 'behind' ELSE 'ok' END AS status
FROM telemetry LEFT JOIN flight_register USING (session_id)
GROUP BY session_id, started_at
