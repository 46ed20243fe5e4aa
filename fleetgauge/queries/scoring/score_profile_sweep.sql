-- uses: metrics_export
WITH scored AS (
    SELECT profile_name, high_pct, medium_pct, session_id, score
    FROM score_profiles p, LATERAL (
        SELECT session_id, least(100, greatest(0, 100 - (
                   p.w_fail * (count(*) FILTER (event = 'FAIL') > 0)::INT
                   + p.w_warn * (count(*) FILTER (event LIKE 'WARN%') / count(*))
                   + p.w_battery * (count(*) FILTER (voltage_v < p.battery_limit) / count(*))
                   + p.w_link * (count(*) FILTER (link_q < p.link_limit) / count(*))
                   + p.w_temp * (count(*) FILTER (temp_c > p.temp_limit) / count(*))))) AS score
        FROM delivered
        GROUP BY session_id
    )
    WHERE high_pct > 0 AND medium_pct > 0 AND high_pct + medium_pct < 1
      AND isfinite(battery_limit + link_limit + temp_limit)
      AND isfinite(w_fail + w_warn + w_battery + w_link + w_temp)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY profile_name ORDER BY score, session_id) AS place,
           greatest(1, round_even(high_pct * count(*) OVER fleet, 0)) AS high,
           greatest(1, round_even(medium_pct * count(*) OVER fleet, 0)) AS medium
    FROM scored
    WINDOW fleet AS (PARTITION BY profile_name)
)
SELECT profile_name, base.risk_class AS base_class,
       CASE WHEN place <= high THEN 'HIGH' WHEN place <= high + medium THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_class,
       count(*) AS sessions, min(score) AS min_score, avg(score) AS mean_score,
       max(score) AS max_score
FROM placed JOIN metrics_export base USING (session_id)
GROUP BY 1, 2, 3
