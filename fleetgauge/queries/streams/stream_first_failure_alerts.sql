-- uses: delivered
SELECT session_id, min(received_at) AS alerted_at,
       first(t_s ORDER BY received_at, t_s) AS alert_t_s,
       min(t_s) AS first_fail_t_s, first(fail_reason ORDER BY t_s, received_at DESC) AS fail_reason,
       first_fail_t_s < alert_t_s AS backdated
FROM delivered
WHERE event = 'FAIL'
GROUP BY session_id
