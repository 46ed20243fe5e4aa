-- Each saved filter with the metrics of the sessions that pass it.
-- uses: metrics_export
SELECT cohort_name, m.*,
       row_number() OVER (PARTITION BY cohort_name ORDER BY reliability_score, session_id)
           AS worst_rank
FROM cohort_filters JOIN metrics_export m
  ON (risk_classes IS NULL OR list_contains(risk_classes, risk_class))
 AND (min_score IS NULL OR reliability_score >= min_score)
 AND (max_score IS NULL OR reliability_score <= max_score)
 AND (had_fail = 1 OR NOT failed_only)
 AND (coalesce(len(fail_reasons), 0) = 0 OR list_contains(fail_reasons, fail_reason))
