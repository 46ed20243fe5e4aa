SELECT session_id, received_at AS silent_from, lead(received_at) OVER contacts AS silent_until,
       (epoch_us(silent_until) - epoch_us(received_at)) / 1e6 AS silence_s,
       max(max(t_s)) OVER contacts AS last_t_s
FROM telemetry
GROUP BY session_id, received_at
WINDOW contacts AS (PARTITION BY session_id ORDER BY received_at)
QUALIFY coalesce(silent_until, (SELECT max(received_at) FROM telemetry))
    > received_at + INTERVAL 30 SECOND
