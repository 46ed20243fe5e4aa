-- uses: delivered
WITH runs AS (
    SELECT DISTINCT strftime(received_at, '%Y-%m') AS run FROM delivered
), scored AS (
    SELECT run, session_id, count(*) AS entry_rows,
           greatest(0, 100 - (60 * (count(*) FILTER (event = 'FAIL') > 0)::BIGINT
                              + 40 * (count(*) FILTER (event LIKE 'WARN%') / count(*))
                              + 20 * (count(*) FILTER (voltage_v < 13.2e0) / count(*))
                              + 15 * (count(*) FILTER (link_q < 0.45e0) / count(*))
                              + 15 * (count(*) FILTER (temp_c > 85) / count(*)))) AS entry_score
    FROM runs JOIN delivered ON strftime(received_at, '%Y-%m') <= run
    GROUP BY run, session_id
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY run ORDER BY entry_score, session_id) AS place,
           greatest(1, round_even(0.2e0 * count(*) OVER (PARTITION BY run), 0)) AS high,
           greatest(1, round_even(0.3e0 * count(*) OVER (PARTITION BY run), 0)) AS medium
    FROM scored
), changes AS (
    SELECT *, CASE WHEN place <= high THEN 'HIGH' WHEN place <= high + medium THEN 'MEDIUM'
                   ELSE 'LOW' END AS risk_class
    FROM placed
    QUALIFY risk_class IS DISTINCT FROM lag(risk_class) OVER (PARTITION BY session_id ORDER BY run)
)
SELECT session_id, run AS from_month,
       lead(run) OVER (PARTITION BY session_id ORDER BY run) AS until_month,
       risk_class, entry_score, entry_rows
FROM changes
