WITH documents AS (
    SELECT folder, CASE WHEN json_type(try_cast(json_text AS JSON)) = 'OBJECT'
                        THEN try_cast(json_text AS JSON) END AS document
    FROM manifests
), entries AS (
    SELECT folder, unnest(document -> '$.sessions[*]') AS entry,
           generate_subscripts(document -> '$.sessions[*]', 1) AS entry_no
    FROM documents
)
SELECT folder, coalesce(entry_no, 0) AS entry_no, document IS NOT NULL AS is_valid,
       coalesce(document ->> 'generated_at', '') AS generated_at,
       entry ->> 'session_id' AS session_id,
       try_cast(entry ->> 'duration_s' AS BIGINT) AS duration_s,
       entry ->> 'file' AS file
FROM documents LEFT JOIN entries USING (folder)
