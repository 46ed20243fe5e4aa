-- uses: read_manifests typed_lines
WITH declared AS (
    SELECT folder, session_id, count(*) AS listed, max(duration_s) AS declared_s
    FROM read_manifests
    WHERE session_id IS NOT NULL
    GROUP BY ALL
), delivered AS (
    SELECT folder, session_id, count(*) AS found, max(t_s) + 1 AS logged_s
    FROM typed_lines
    WHERE fault IS NULL AND folder IN (SELECT folder FROM read_manifests WHERE is_valid)
    GROUP BY ALL
)
SELECT folder, session_id, coalesce(listed, 0) AS entries, declared_s,
       coalesce(found, 0) AS logged_rows, logged_s,
       CASE WHEN listed IS NULL THEN 'unlisted' WHEN found IS NULL THEN 'not_delivered'
            WHEN declared_s = logged_s THEN 'match' ELSE 'differs' END AS status
FROM declared FULL JOIN delivered USING (folder, session_id)
