-- uses: delivered
SELECT session_id, t_s, count(*) AS copies, count(DISTINCT received_at) AS deliveries,
       count(DISTINCT (voltage_v, current_a, temp_c, cpu_load_pct, link_q, event, fail_reason))
           AS variants,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM delivered
GROUP BY session_id, t_s
HAVING count(*) > 1
