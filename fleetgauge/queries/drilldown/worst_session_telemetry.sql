-- uses: members
SELECT cohort_name, row_number() OVER (PARTITION BY cohort_name ORDER BY t_s, received_at)
           AS row_no,
       d.* EXCLUDE (received_at)
FROM members JOIN delivered d USING (session_id)
WHERE worst_rank = 1
