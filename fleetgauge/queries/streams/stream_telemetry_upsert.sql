-- uses: latest
SELECT * EXCLUDE (fail_t) FROM latest
