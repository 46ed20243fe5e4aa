-- uses: metrics_export
SELECT facet, choice, row_number() OVER (PARTITION BY facet ORDER BY choice) AS choice_no,
       (SELECT min(reliability_score) FROM metrics_export) AS min_score,
       (SELECT max(reliability_score) FROM metrics_export) AS max_score
FROM (
    SELECT 'risk_class' AS facet, risk_class AS choice FROM metrics_export
    UNION
    SELECT 'fail_reason', fail_reason FROM metrics_export
    WHERE regexp_matches(fail_reason, '[^\pZ\t-\r\x1c-\x1f\x85]')
)
