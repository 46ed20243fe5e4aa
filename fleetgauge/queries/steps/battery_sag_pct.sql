-- uses: session_features
SELECT session_id, battery_sag_pct FROM session_features
