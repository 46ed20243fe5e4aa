-- Every request with each telemetry row inside its window.
-- uses: delivered focus_windows
WITH windows AS (
    SELECT request_id, session_id, important_only, coalesce(r.win_start, t_min) AS first_s,
           coalesce(r.win_end, t_max) AS last_s,
           CASE WHEN fail_t BETWEEN first_s AND last_s THEN fail_t END AS fail_marker_t
    FROM window_requests r JOIN focus_windows USING (session_id)
)
SELECT * FROM windows JOIN delivered USING (session_id) WHERE t_s BETWEEN first_s AND last_s
