-- uses: session_features
SELECT session_id, fail_reason FROM session_features WHERE had_fail = 1
