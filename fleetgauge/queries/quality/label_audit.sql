-- uses: tag_events
SELECT logged AS logged_event, event AS derived_event, count(*) AS row_count,
       count(DISTINCT session_id) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY logged) AS share
FROM (SELECT *, coalesce(logged_event, '') AS logged FROM tag_events)
GROUP BY logged, event
