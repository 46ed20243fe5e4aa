-- The non-empty lines of every session log, split into unquoted fields, beside the header's.
WITH numbered AS (
    SELECT folder, file_path, landed_at, unnest(lines) AS line_text,
           generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n')
                   AS lines
        FROM log_files
        WHERE file_name GLOB 'S*.csv'
    )
), split AS (
    SELECT *, [
        CASE WHEN field LIKE '"%",' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END
        FOR field IN regexp_extract_all(line_text || ',', '"(?:[^"]|"")*",|[^,]*,')
    ] AS fields
    FROM numbered
    WHERE line_text <> ''
)
SELECT *, first(fields) OVER file AS header, row_number() OVER file = 1 AS is_header
FROM split
WINDOW file AS (PARTITION BY file_path ORDER BY line_no)
