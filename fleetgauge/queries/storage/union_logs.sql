-- uses: read_raw_logs
SELECT * FROM telemetry UNION ALL BY NAME SELECT * FROM read_raw_logs
