WITH timed AS (
    SELECT session_id, (epoch_us(received_at) - epoch_us(started_at) - t_s * 1000000) / 1e6
               AS delay,
           received_at > min(received_at) OVER (
               PARTITION BY session_id ORDER BY t_s
               RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
           ) AS overtaken
    FROM telemetry LEFT JOIN flight_register USING (session_id)
)
SELECT session_id, count(*) AS rows_total, count(*) FILTER (overtaken) AS out_of_order_rows,
       sum((delay > 60)::INT)::BIGINT AS late_rows, median(delay) AS median_delay_s,
       max(delay) AS max_delay_s
FROM timed
GROUP BY session_id
