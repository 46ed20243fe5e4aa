-- uses: members
SELECT cohort_name, count(session_id) AS sessions, count(*) FILTER (had_fail = 1) AS failures,
       coalesce(avg(had_fail), 0) AS failure_rate, avg(time_to_first_fail_s) AS mttf_s,
       min(reliability_score) AS worst_score
FROM cohort_filters LEFT JOIN members USING (cohort_name)
GROUP BY cohort_name
