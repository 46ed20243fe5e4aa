-- uses: members
SELECT cohort_name, fail_reason, count(*) AS failures,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort_name) AS share, 100 * share AS share_pct,
       row_number() OVER (PARTITION BY cohort_name ORDER BY count(*) DESC, fail_reason)
           AS share_rank
FROM members
WHERE had_fail = 1 AND fail_reason <> ''
GROUP BY cohort_name, fail_reason
