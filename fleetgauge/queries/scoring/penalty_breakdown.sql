-- uses: metrics_export
WITH points AS (
    SELECT risk_class, unnest(['fail', 'warning', 'battery', 'link', 'temperature']) AS factor,
           unnest([60e0 * had_fail, 40 * warning_density, 20 * battery_sag_pct, 15 * link_drop_pct,
                   15 * overheat_pct]) AS lost
    FROM metrics_export
)
SELECT risk_class, factor, count(*) FILTER (lost > 0) AS sessions_hit, sum(lost) AS total_points,
       avg(lost) AS mean_points,
       sum(lost) / nullif(sum(sum(lost)) OVER (PARTITION BY risk_class), 0) AS share
FROM (FROM points UNION ALL SELECT 'ALL', factor, lost FROM points)
GROUP BY risk_class, factor
