-- uses: session_features
SELECT session_id, link_drop_pct FROM session_features
