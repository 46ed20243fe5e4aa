-- uses: focus_windows
SELECT request_id, coalesce(r.win_start, t_min) AS win_start, coalesce(r.win_end, t_max) AS win_end,
       t.*
FROM telemetry t JOIN window_requests r USING (session_id) JOIN focus_windows USING (session_id)
WHERE t_s BETWEEN coalesce(r.win_start, t_min) AND coalesce(r.win_end, t_max)
