-- uses: latest
WITH gaps AS (
    SELECT session_id, t_s - 1 AS gap_end, link_q AS link_after,
           greatest(0, lag(t_s, 1, -1) OVER (PARTITION BY session_id ORDER BY t_s) + 1) AS gap_start
    FROM latest
)
SELECT g.session_id, gap_start, gap_end, gap_end - gap_start + 1 AS missing_s,
       link_q AS link_before, link_after
FROM gaps g LEFT JOIN latest l ON g.session_id = l.session_id AND t_s = gap_start - 1
WHERE gap_start <= gap_end
