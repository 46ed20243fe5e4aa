-- uses: members
WITH binned AS (
    SELECT cohort_name, min(reliability_score) OVER cohort AS lo,
           max(reliability_score) OVER cohort AS hi,
           CASE WHEN hi = lo THEN 0
                ELSE least(24, floor((reliability_score - lo) / (hi - lo) * 25)) END::BIGINT
                    AS bin_no
    FROM members
    WINDOW cohort AS (PARTITION BY cohort_name)
)
SELECT cohort_name, bin_no, lo + bin_no * (hi - lo) / 25 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 25 AS bin_high, count(*) AS sessions
FROM binned
GROUP BY cohort_name, bin_no, lo, hi
