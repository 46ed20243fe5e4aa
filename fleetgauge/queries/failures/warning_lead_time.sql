-- uses: latest
SELECT session_id, fail_t, min(fail_reason) FILTER (t_s = fail_t) AS fail_reason,
       count(*) FILTER (warned) AS warn_seconds, fail_t - min(t_s) FILTER (warned) AS first_lead_s,
       fail_t - max(t_s) FILTER (warned) AS last_lead_s,
       arg_max(event, t_s) FILTER (warned) AS last_warning
FROM (SELECT *, t_s < fail_t AND event LIKE 'WARN%' AS warned FROM latest WHERE fail_t IS NOT NULL)
GROUP BY session_id, fail_t
