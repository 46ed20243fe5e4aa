-- uses: requested_rows
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, event NULLS LAST)
           AS count_rank,
       session_id, event, count(*) AS row_count
FROM requested_rows
GROUP BY request_id, session_id, event
