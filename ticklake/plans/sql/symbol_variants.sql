WITH s AS (SELECT symbol, upper(trim(symbol)) AS canonical, count(*) AS ticks FROM ticks GROUP BY symbol)
SELECT symbol, canonical, ticks FROM s
WHERE canonical IN (SELECT canonical FROM s GROUP BY canonical HAVING count(*) > 1)
