-- uses: latest_values
SELECT session_id, sensor, count(*) AS readings, avg(value) AS mean_value,
       60 * regr_slope(value, t_s) AS slope_per_min
FROM latest_values
WHERE sensor IN ('voltage_v', 'temp_c', 'link_q') AND (fail_t IS NULL OR t_s < fail_t)
GROUP BY session_id, sensor
HAVING count(*) >= 2
