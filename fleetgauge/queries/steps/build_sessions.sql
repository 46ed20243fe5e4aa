-- uses: session_features
SELECT session_id, duration_s, had_fail, fail_reason, first_fail_t_s, generated_at
FROM session_features
