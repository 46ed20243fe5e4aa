-- uses: metrics_export
SELECT count(*) AS sessions, count(*) FILTER (had_fail = 1) AS failures,
       coalesce(avg(had_fail), 0) AS failure_rate, avg(time_to_first_fail_s) AS mttf_s,
       min(reliability_score) AS worst_score
FROM metrics_export
