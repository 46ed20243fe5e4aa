-- The last received row of each session and second, with the session's first failure among them.
-- uses: delivered
SELECT *, min(t_s) FILTER (event = 'FAIL') OVER (PARTITION BY session_id) AS fail_t
FROM (
    FROM delivered
    QUALIFY row_number() OVER (PARTITION BY session_id, t_s ORDER BY received_at DESC) = 1
)
