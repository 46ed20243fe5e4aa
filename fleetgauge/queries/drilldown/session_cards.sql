-- uses: metrics_export
SELECT session_id, risk_class, reliability_score, had_fail, fail_reason, time_to_first_fail_s,
       warning_density, battery_sag_pct, link_drop_pct, overheat_pct, count(*) AS requests
FROM metrics_export JOIN window_requests USING (session_id)
GROUP BY ALL
