-- uses: latest
WITH breaches AS (
    SELECT session_id, t_s, fail_t, 'battery_sag' AS kind, voltage_v AS value
    FROM latest WHERE voltage_v < 13.2e0
    UNION ALL SELECT session_id, t_s, fail_t, 'link_drop', link_q FROM latest WHERE link_q < 0.45e0
    UNION ALL SELECT session_id, t_s, fail_t, 'overheat', temp_c FROM latest WHERE temp_c > 85
), islands AS (
    SELECT *, t_s - row_number() OVER (PARTITION BY session_id, kind ORDER BY t_s) AS island
    FROM breaches
)
SELECT session_id, kind, min(t_s) AS start_s, max(t_s) AS end_s, count(*) AS length_s,
       CASE WHEN kind = 'overheat' THEN max(value) ELSE min(value) END AS worst_value,
       count(*) FILTER (t_s = fail_t) > 0 AS holds_first_fail
FROM islands
GROUP BY session_id, kind, island
