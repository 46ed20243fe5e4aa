-- uses: cards
SELECT session_id, reliability_score FROM cards WHERE reliability_score BETWEEN 0 AND 40
