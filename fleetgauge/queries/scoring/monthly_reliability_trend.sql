-- uses: metrics_export
WITH months AS (
    SELECT date_trunc('month', started_at) AS month, count(*) AS sessions,
           sum(had_fail)::BIGINT AS failures, count(*) FILTER (risk_class = 'HIGH') AS high_risk,
           avg(had_fail) AS failure_rate, avg(time_to_first_fail_s) AS mttf_s,
           avg(reliability_score) AS mean_score
    FROM metrics_export LEFT JOIN flight_register USING (session_id)
    GROUP BY 1
)
SELECT coalesce(strftime(month, '%Y-%m'), 'unknown') AS flight_month, * EXCLUDE (month),
       (SELECT sum(failures) / sum(sessions) FROM months recent
        WHERE recent.month BETWEEN months.month - INTERVAL 2 MONTH AND months.month)
            AS failure_rate_3m
FROM months
