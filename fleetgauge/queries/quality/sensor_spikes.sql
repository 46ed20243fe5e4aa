-- uses: latest_values
WITH neighbourhoods AS (
    SELECT *, list_sort(list(value) OVER (
        PARTITION BY session_id, sensor ORDER BY t_s RANGE BETWEEN 5 PRECEDING AND 5 FOLLOWING
    )) AS nearby
    FROM latest_values
)
SELECT session_id, sensor, t_s, value AS reading, nearby[(len(nearby) + 1) // 2] AS local_median
FROM neighbourhoods
WHERE len(nearby) >= 5
  AND abs(value - local_median) > CASE sensor WHEN 'voltage_v' THEN 1.5 WHEN 'current_a' THEN 10
      WHEN 'temp_c' THEN 20 WHEN 'cpu_load_pct' THEN 30 ELSE 0.5 END
