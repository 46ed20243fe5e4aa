-- Every session's class and score with the figures that explain them.
-- uses: metrics_export
SELECT session_id, risk_class, reliability_score, had_fail, fail_reason, time_to_first_fail_s,
       warning_density, battery_sag_pct, link_drop_pct, overheat_pct
FROM metrics_export
