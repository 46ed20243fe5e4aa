-- uses: session_features
SELECT session_id, overheat_pct FROM session_features
