-- uses: metrics_export
SELECT min(reliability_score) AS min_score, max(reliability_score) AS max_score FROM metrics_export
