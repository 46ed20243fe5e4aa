-- uses: requested_rows
SELECT request_id, sensor,
       (t_s - (t_s::HUGEINT - first_s) % ((last_s::HUGEINT - first_s + 200) // 200))::BIGINT
           AS slot_start,
       count(*) AS readings, min(value) AS min_value, avg(value) AS mean_value,
       max(value) AS max_value
FROM requested_rows UNPIVOT (value FOR sensor IN (voltage_v, temp_c, link_q))
WHERE isfinite(value)
GROUP BY 1, 2, 3
