-- uses: members
SELECT cohort_name, session_id, worst_rank, reliability_score, risk_class, had_fail, fail_reason
FROM members
