-- uses: delivered
WITH checked AS (
    SELECT *, min(t_s) FILTER (event = 'FAIL') OVER (PARTITION BY session_id) AS fail_t,
           [voltage_v BETWEEN 12 AND 16.8e0, current_a BETWEEN 5 AND 35, temp_c BETWEEN 20 AND 110,
            cpu_load_pct BETWEEN 10 AND 95, link_q BETWEEN 0 AND 1] AS valid
    FROM delivered
)
SELECT session_id, count(*) AS rows_total, count(DISTINCT t_s) AS seconds_logged,
       count(DISTINCT t_s) / (max(t_s) - min(t_s) + 1) AS coverage,
       sum(5 - list_count(valid))::BIGINT AS missing_readings,
       sum(len([inside FOR inside IN valid IF NOT inside]))::BIGINT AS out_of_range,
       5 - list_count([min(voltage_v), min(current_a), min(temp_c), min(cpu_load_pct), min(link_q)])
           AS dead_sensors,
       count(*) - count(*) FILTER (
           event IN ('OK', 'WARN_BATTERY', 'WARN_LINK', 'WARN_TEMP', 'FAIL')) AS unknown_events,
       count(*) FILTER (t_s > fail_t AND event IS DISTINCT FROM 'FAIL') AS unlatched_rows
FROM checked
GROUP BY session_id
