-- uses: delivered
SELECT session_id, t_s, received_at, event AS logged_event,
       CASE WHEN temp_c > 85 THEN 'WARN_TEMP' WHEN link_q < 0.45e0 THEN 'WARN_LINK'
            WHEN voltage_v < 13.2e0 THEN 'WARN_BATTERY' ELSE 'OK' END AS event
FROM delivered
