-- uses: cards
SELECT * FROM cards WHERE fail_reason IN ('battery_sag', 'overheat')
