-- uses: session_features
SELECT session_id, warning_density FROM session_features
