-- uses: etl_rebuild
WITH ratios AS (
    SELECT folder, session_id, count(*) AS rows_total,
           count(*) FILTER (event LIKE 'WARN%') / count(*) AS warning_density,
           count(*) FILTER (voltage_v < 13.2e0) / count(*) AS battery_sag_pct,
           count(*) FILTER (link_q < 0.45e0) / count(*) AS link_drop_pct,
           count(*) FILTER (temp_c > 85) / count(*) AS overheat_pct
    FROM loaded_rows
    GROUP BY ALL
), scored AS (
    SELECT * EXCLUDE (rows_loaded), first_fail_t_s AS time_to_first_fail_s,
           greatest(0, 100 - (60 * had_fail + 40 * warning_density + 20 * battery_sag_pct
                              + 15 * link_drop_pct + 15 * overheat_pct)) AS reliability_score
    FROM etl_rebuild JOIN ratios USING (folder, session_id)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY folder ORDER BY reliability_score, session_id)
               AS place,
           greatest(1, round_even(0.2e0 * count(*) OVER (PARTITION BY folder), 0)) AS high,
           greatest(1, round_even(0.3e0 * count(*) OVER (PARTITION BY folder), 0)) AS medium
    FROM scored
)
SELECT * EXCLUDE (place, high, medium),
       CASE WHEN place <= high THEN 'HIGH' WHEN place <= high + medium THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_class,
       max(reliability_score) FILTER (place <= high) OVER fleet AS risk_threshold_high,
       max(reliability_score) FILTER (place <= high + medium) OVER fleet AS risk_threshold_medium
FROM placed
WINDOW fleet AS (PARTITION BY folder)
