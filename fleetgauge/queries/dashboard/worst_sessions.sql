-- uses: members
SELECT cohort_name, worst_rank, session_id, risk_class, reliability_score, had_fail, fail_reason,
       time_to_first_fail_s, warning_density, battery_sag_pct, link_drop_pct, overheat_pct
FROM members
WHERE worst_rank <= 30
