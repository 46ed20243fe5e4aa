-- uses: session_features
WITH warned AS (
    SELECT event AS warning, session_id, had_fail, bool_or(first_fail_t_s - t_s <= 60) AS in_time
    FROM telemetry JOIN session_features USING (session_id)
    WHERE event LIKE 'WARN%' AND (had_fail = 0 OR t_s < first_fail_t_s)
    GROUP BY ALL
)
SELECT warning, count(*) FILTER (in_time) AS announced,
       count(*) FILTER (NOT in_time) AS failed_later,
       count(*) FILTER (had_fail = 0) AS false_alarms, announced / count(*) AS precision
FROM warned
GROUP BY warning
