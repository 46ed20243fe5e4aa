-- uses: latest_values
SELECT sensor, floor(t_s / 60)::BIGINT AS flight_minute, count(*) AS readings,
       count(DISTINCT session_id) AS sessions, quantile_cont(value, 0.05) AS p05,
       quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.95) AS p95
FROM latest_values
WHERE event IS DISTINCT FROM 'FAIL'
GROUP BY 1, 2
