-- Usable 2009-2018 daily prices, one row per quote row and known sector of its ticker.
WITH sectors AS (
    SELECT DISTINCT ticker, sector FROM companies
    WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'
)
SELECT q.ticker, q.date, q.close, q.volume, s.sector
FROM quotes q JOIN sectors s ON q.ticker = s.ticker
WHERE q.date IS NOT NULL AND q.close IS NOT NULL
  AND q.date >= DATE '2009-01-01' AND q.date < DATE '2019-01-01'
