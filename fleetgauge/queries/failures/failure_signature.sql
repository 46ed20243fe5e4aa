-- uses: latest_values
SELECT f.fail_reason, sensor, v.t_s - f.t_s AS offset_s, count(*) AS sessions,
       avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM latest_values v JOIN latest f ON v.session_id = f.session_id AND v.fail_t = f.t_s
WHERE v.t_s - f.t_s BETWEEN -60 AND 60
GROUP BY 1, 2, 3
