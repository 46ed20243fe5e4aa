-- uses: log_lines
WITH files AS (
    SELECT f.file_path, f.folder, f.landed_at, coalesce(any_value(header), []) AS names,
           count(*) FILTER (NOT is_header) AS data_lines,
           ['session_id', 't_s', 'voltage_v', 'current_a', 'temp_c', 'cpu_load_pct', 'link_q',
            'event', 'fail_reason'] AS standard
    FROM log_files f LEFT JOIN log_lines USING (file_path)
    WHERE file_name GLOB 'S*.csv'
    GROUP BY 1, 2, 3
)
SELECT coalesce(array_to_string(names, ','), '') AS layout,
       count(*) AS file_count,
       count(DISTINCT folder) AS folder_count,
       sum(data_lines)::BIGINT AS data_lines,
       coalesce(array_to_string([n FOR n IN standard IF n NOT IN names], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN names IF n NOT IN standard], ','), '') AS extra_columns,
       min(landed_at) AS first_seen,
       max(landed_at) AS last_seen
FROM files
GROUP BY names, standard
