-- uses: metrics_export
WITH scored AS (
    SELECT session_id, count(*) AS old_rows,
           greatest(0, 100 - (60 * (count(*) FILTER (event = 'FAIL') > 0)::INT
               + 40 * (count(*) FILTER (event LIKE 'WARN%') / count(*))
               + 20 * (count(*) FILTER (voltage_v < 13.2e0) / count(*))
               + 15 * (count(*) FILTER (link_q < 0.45e0) / count(*))
               + 15 * (count(*) FILTER (temp_c > 85) / count(*)))) AS old_score
    FROM delivered
    WHERE received_at < '2025-01-01'
    GROUP BY session_id
), old AS (
    SELECT *, row_number() OVER (ORDER BY old_score, session_id) AS place,
           greatest(1, round_even(0.2e0 * count(*) OVER (), 0)) AS high,
           greatest(1, round_even(0.3e0 * count(*) OVER (), 0)) AS medium,
           CASE WHEN place <= high THEN 'HIGH' WHEN place <= high + medium THEN 'MEDIUM'
                ELSE 'LOW' END AS old_class
    FROM scored
)
SELECT session_id, rows_total - coalesce(old_rows, 0) AS rows_added, old_score, old_class,
       reliability_score, risk_class,
       CASE WHEN old_rows IS NULL THEN 'new' WHEN rows_added > 0 THEN 'updated'
            WHEN old_class <> risk_class THEN 'reclassed' ELSE 'unchanged' END AS outcome
FROM metrics_export LEFT JOIN old USING (session_id)
