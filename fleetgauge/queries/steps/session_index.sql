-- uses: members
SELECT cohort_name, session_id,
       row_number() OVER (PARTITION BY cohort_name ORDER BY session_id) AS session_index
FROM members
