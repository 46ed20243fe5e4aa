-- The telemetry of the folders that can be loaded.
-- uses: validate_raw_folders
SELECT * FROM typed_lines
WHERE folder IN (SELECT folder FROM validate_raw_folders WHERE status = 'ok')
