-- Every data line with its typed values and, if it cannot be loaded, its fault.
-- uses: log_lines
WITH numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
              AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
        FOR field IN fields
    ] AS numbers
    FROM log_lines
    WHERE NOT is_header
)
SELECT folder, file_path, landed_at, line_no, line_text,
       nullif(fields[list_position(header, 'session_id')], '') AS session_id,
       try_cast(trunc(numbers[list_position(header, 't_s')]) AS BIGINT) AS t_s,
       numbers[list_position(header, 'voltage_v')] AS voltage_v,
       numbers[list_position(header, 'current_a')] AS current_a,
       numbers[list_position(header, 'temp_c')] AS temp_c,
       numbers[list_position(header, 'cpu_load_pct')] AS cpu_load_pct,
       numbers[list_position(header, 'link_q')] AS link_q,
       nullif(fields[list_position(header, 'event')], '') AS event,
       coalesce(fields[list_position(header, 'fail_reason')], '') AS fail_reason,
       coalesce(array_to_string([
           name || '=' || fields[list_position(header, name)]
           FOR name IN list_sort(header)
           IF fields[list_position(header, name)] <> '' AND name NOT IN (
               'session_id', 't_s', 'voltage_v', 'current_a', 'temp_c', 'cpu_load_pct', 'link_q',
               'event', 'fail_reason')
       ], ';'), '') AS extras,
       CASE WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN session_id IS NULL THEN 'no_session_id'
            WHEN t_s IS NULL THEN 'bad_t_s' END AS fault
FROM numbers
