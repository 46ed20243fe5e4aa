-- uses: latest
WITH states AS (
    SELECT session_id, t_s,
           CASE WHEN event = 'FAIL' OR event LIKE 'WARN%' THEN event ELSE 'OK' END AS state
    FROM latest
)
SELECT a.state AS from_state, b.state AS to_state, count(*) AS transitions,
       count(DISTINCT a.session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS probability
FROM states a JOIN states b ON a.session_id = b.session_id AND a.t_s + 1 = b.t_s
GROUP BY a.state, b.state
