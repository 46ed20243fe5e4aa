-- uses: members
SELECT cohort_name, session_id, row_number() OVER recent AS session_index, had_fail,
       avg(had_fail) OVER recent AS rolling_fail_rate
FROM members
WINDOW recent AS (PARTITION BY cohort_name ORDER BY session_id ROWS 6 PRECEDING)
QUALIFY count(*) OVER (PARTITION BY cohort_name) > 5
