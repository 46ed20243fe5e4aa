-- uses: cards
SELECT * FROM cards WHERE had_fail = 1
