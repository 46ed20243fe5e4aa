-- uses: members
SELECT cohort_name, fail_reason, count(*) AS failures, median(time_to_first_fail_s) AS median_ttf_s
FROM members
WHERE had_fail = 1 AND fail_reason <> ''
GROUP BY cohort_name, fail_reason
