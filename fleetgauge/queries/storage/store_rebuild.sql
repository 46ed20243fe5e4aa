-- uses: latest
SELECT session_id, max(t_s) + 1 AS duration_s, (min(fail_t) IS NOT NULL)::BIGINT AS had_fail,
       coalesce(min(fail_reason) FILTER (t_s = fail_t), '') AS fail_reason,
       min(fail_t) AS first_fail_t_s, count(*) AS rows_kept,
       min(rows_delivered) - count(*) AS rows_set_aside
FROM latest
JOIN (SELECT session_id, count(*) AS rows_delivered FROM telemetry GROUP BY ALL) USING (session_id)
GROUP BY session_id
