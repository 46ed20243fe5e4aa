-- uses: members
SELECT cohort_name, feature,
       CASE WHEN min(value) < max(value) AND min(had_fail) = 0 THEN corr(value, had_fail) END
           AS correlation,
       count(*) AS sessions
FROM members
UNPIVOT (value FOR feature IN (warning_density, battery_sag_pct, link_drop_pct, overheat_pct))
GROUP BY cohort_name, feature
HAVING max(had_fail) = 1
