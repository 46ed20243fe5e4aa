-- uses: latest_values
WITH gaps AS (
    SELECT session_id, sensor, lag(t_s) OVER series AS a, t_s AS b, lag(value) OVER series AS va,
           value AS vb
    FROM latest_values
    WINDOW series AS (PARTITION BY session_id, sensor ORDER BY t_s)
    QUALIFY b - a BETWEEN 2 AND 10
)
SELECT session_id, sensor, t_s, va + (vb - va) * (t_s - a) / (b - a) AS filled_value,
       received_at IS NOT NULL AS had_row
FROM (SELECT *, unnest(range(a + 1, b)) AS t_s FROM gaps) LEFT JOIN latest USING (session_id, t_s)
