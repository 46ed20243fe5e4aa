-- uses: metrics_export relabel_telemetry
WITH scored AS (
    SELECT session_id, (count(*) FILTER (event = 'FAIL') > 0)::BIGINT AS new_had_fail,
           greatest(0, 100 - (60 * new_had_fail
               + 40 * (count(*) FILTER (event LIKE 'WARN%') / count(*))
               + 20 * (count(*) FILTER (voltage_v < 13.2e0) / count(*))
               + 15 * (count(*) FILTER (link_q < 0.45e0) / count(*))
               + 15 * (count(*) FILTER (temp_c > 85) / count(*)))) AS new_score
    FROM relabel_telemetry
    GROUP BY session_id
), placed AS (
    SELECT *, row_number() OVER (ORDER BY new_score, session_id) AS place,
           greatest(1, round_even(0.2e0 * count(*) OVER (), 0)) AS high,
           greatest(1, round_even(0.3e0 * count(*) OVER (), 0)) AS medium
    FROM scored
)
SELECT session_id, had_fail AS old_had_fail, new_had_fail, reliability_score AS old_score,
       new_score,
       risk_class AS old_class,
       CASE WHEN place <= high THEN 'HIGH' WHEN place <= high + medium THEN 'MEDIUM'
            ELSE 'LOW' END AS new_class
FROM metrics_export JOIN placed USING (session_id)
