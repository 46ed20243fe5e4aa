-- uses: metrics_export
SELECT session_id, reliability_score,
       row_number() OVER (ORDER BY reliability_score, session_id) AS fleet_rank, risk_class
FROM metrics_export
