-- uses: session_features
SELECT session_id, started_at, coalesce(rows_total, 0) AS rows_total,
       coalesce(warning_density, 0) AS warning_density,
       coalesce(battery_sag_pct, 0) AS battery_sag_pct,
       coalesce(link_drop_pct, 0) AS link_drop_pct,
       coalesce(overheat_pct, 0) AS overheat_pct,
       time_to_first_fail_s
FROM flight_register LEFT JOIN session_features USING (session_id)
