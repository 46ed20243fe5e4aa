-- uses: requested_rows
SELECT request_id, session_id, t_s, unnest(['voltage_v', 'temp_c', 'link_q']) AS sensor,
       unnest([voltage_v, temp_c, link_q]) AS reading, unnest([13.2e0, 85e0, 0.45e0]) AS threshold,
       fail_marker_t
FROM requested_rows
