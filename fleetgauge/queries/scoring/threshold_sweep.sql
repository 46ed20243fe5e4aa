-- uses: session_features
WITH candidates AS (
    SELECT unnest(['voltage_v', 'link_q', 'temp_c']) AS sensor, step,
           unnest([(120 + step) / 10, (10 + 5 * step) / 200, 65e0 + 2 * step]) AS threshold
    FROM range(21) steps(step)
), sound_values AS (
    SELECT DISTINCT session_id, had_fail, sensor, value
    FROM delivered UNPIVOT (value FOR sensor IN (voltage_v, link_q, temp_c))
    JOIN session_features USING (session_id)
    WHERE had_fail = 0 OR t_s < first_fail_t_s
), flagged AS (
    SELECT c.sensor, step, threshold,
           count(DISTINCT session_id) FILTER (had_fail = 1) AS caught,
           count(DISTINCT session_id) FILTER (had_fail = 0) AS false_alarms,
           (SELECT count(*) FROM session_features WHERE had_fail = 1) AS failed,
           (SELECT count(*) FROM session_features WHERE had_fail = 0) AS sound
    FROM candidates c LEFT JOIN sound_values v ON c.sensor = v.sensor
     AND CASE WHEN c.sensor = 'temp_c' THEN value > threshold ELSE value < threshold END
    GROUP BY 1, 2, 3
)
SELECT sensor, step, threshold, caught, failed - caught AS missed, false_alarms,
       sound - false_alarms AS quiet, caught / nullif(caught + false_alarms, 0) AS alarm_precision,
       caught / nullif(failed, 0) AS alarm_recall
FROM flagged
