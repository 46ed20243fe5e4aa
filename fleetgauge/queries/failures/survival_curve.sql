WITH endings AS (
    SELECT min(t_s) FILTER (event = 'FAIL') AS fail_t, coalesce(fail_t, max(t_s)) AS ended_at
    FROM telemetry
    GROUP BY session_id
), steps AS (
    SELECT ended_at AS t_s, (sum(count(*)) OVER (ORDER BY ended_at DESC))::BIGINT AS at_risk,
           count(fail_t) AS failures
    FROM endings
    GROUP BY ended_at
)
SELECT *, product(1 - failures / at_risk) OVER (ORDER BY t_s) AS survival,
       sum(failures / at_risk) OVER (ORDER BY t_s) AS cumulative_hazard
FROM steps
WHERE failures > 0
