-- uses: metrics_export
SELECT DISTINCT risk_threshold_high, risk_threshold_medium FROM metrics_export
