-- uses: focus_windows
SELECT session_id, t_min, t_max, fail_t FROM focus_windows
