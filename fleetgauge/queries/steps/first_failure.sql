-- uses: session_features
SELECT session_id, had_fail, first_fail_t_s FROM session_features
