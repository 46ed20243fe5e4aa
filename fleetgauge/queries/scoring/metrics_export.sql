-- uses: session_features
WITH scored AS (
    SELECT *, greatest(0, 100 - (60 * had_fail + 40 * warning_density + 20 * battery_sag_pct
                                 + 15 * link_drop_pct + 15 * overheat_pct)) AS reliability_score
    FROM session_features
), placed AS (
    SELECT *, row_number() OVER (ORDER BY reliability_score, session_id) AS place,
           greatest(1, round_even(0.2e0 * count(*) OVER (), 0)) AS high,
           greatest(1, round_even(0.3e0 * count(*) OVER (), 0)) AS medium
    FROM scored
)
SELECT * EXCLUDE (place, high, medium),
       CASE WHEN place <= high THEN 'HIGH' WHEN place <= high + medium THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_class,
       max(reliability_score) FILTER (place <= high) OVER () AS risk_threshold_high,
       max(reliability_score) FILTER (place <= high + medium) OVER () AS risk_threshold_medium
FROM placed
