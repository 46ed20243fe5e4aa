-- uses: metrics_export
SELECT session_id, rows_total, had_fail, first_fail_t_s, warning_density, battery_sag_pct,
       link_drop_pct, overheat_pct, reliability_score, risk_class
FROM metrics_export
