-- uses: cards
SELECT * FROM cards WHERE risk_class IN ('HIGH', 'MEDIUM')
