-- uses: metrics_export
SELECT session_id, had_fail, warning_density, battery_sag_pct, link_drop_pct, overheat_pct,
       reliability_score
FROM metrics_export
