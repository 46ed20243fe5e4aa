-- uses: members
SELECT cohort_name, risk_class, count(*) AS sessions,
       row_number() OVER (PARTITION BY cohort_name ORDER BY count(*) DESC, risk_class) AS size_rank
FROM members
GROUP BY cohort_name, risk_class
