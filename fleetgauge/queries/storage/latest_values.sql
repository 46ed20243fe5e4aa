-- One row per finite reading of each second's last delivery.
-- uses: latest
SELECT *
FROM latest UNPIVOT (value FOR sensor IN (voltage_v, current_a, temp_c, cpu_load_pct, link_q))
WHERE isfinite(value)
