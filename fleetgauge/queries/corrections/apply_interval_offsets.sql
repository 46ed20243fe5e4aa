-- uses: delivered second_offsets
SELECT session_id, t_s, received_at, coalesce(link_offsets, 0) AS offsets_applied,
       CASE WHEN link_q IS NOT NULL THEN least(greatest(link_q + coalesce(link_delta, 0), 0), 1) END
           AS link_q
FROM delivered LEFT JOIN second_offsets USING (session_id, t_s)
