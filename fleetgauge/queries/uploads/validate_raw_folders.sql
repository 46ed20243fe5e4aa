-- uses: read_manifests typed_lines
WITH logs AS (
    SELECT f.folder, count(*) AS logs,
           bool_and(coalesce(list_has_all(header, ['session_id', 't_s', 'voltage_v', 'current_a',
               'temp_c', 'cpu_load_pct', 'link_q', 'event']), false)) AS headers_ok
    FROM log_files f LEFT JOIN (FROM log_lines WHERE is_header) USING (file_path)
    WHERE file_name GLOB 'S*.csv'
    GROUP BY ALL
), lines AS (
    SELECT folder, count(*) FILTER (fault IS NULL) AS good, count(fault) AS bad,
           count(DISTINCT session_id) FILTER (fault IS NULL) AS ids
    FROM typed_lines
    GROUP BY ALL
), repeats AS (
    SELECT folder, count(*) AS repeated
    FROM (
        SELECT folder FROM typed_lines WHERE fault IS NULL
        GROUP BY folder, session_id, t_s HAVING count(*) > 1
    )
    GROUP BY ALL
)
SELECT folder,
       CASE WHEN folder IN (SELECT folder FROM read_manifests WHERE NOT is_valid)
                THEN 'bad_manifest'
            WHEN logs.logs IS NULL THEN 'no_logs'
            WHEN NOT headers_ok THEN 'bad_header'
            WHEN bad > 0 THEN 'bad_lines'
            WHEN repeated > 0 THEN 'repeated_keys'
            ELSE 'ok' END AS status,
       coalesce(logs.logs, 0) AS log_count, coalesce(good, 0) AS good_rows,
       coalesce(bad, 0) AS bad_lines, coalesce(ids, 0) AS sessions,
       coalesce(repeated, 0) AS repeated_keys
FROM (SELECT folder FROM log_files UNION SELECT folder FROM manifests)
LEFT JOIN logs USING (folder)
LEFT JOIN lines USING (folder)
LEFT JOIN repeats USING (folder)
