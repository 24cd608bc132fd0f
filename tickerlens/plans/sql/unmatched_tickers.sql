-- Tickers with usable price rows but no company row of known sector, with their usable row count
-- and whether any company row carries them.
WITH usable AS (
    SELECT ticker, count(*) AS n FROM quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL GROUP BY ticker
)
SELECT u.ticker, u.n AS "rows",
       EXISTS (SELECT 1 FROM companies c WHERE c.ticker = u.ticker) AS has_company
FROM usable u
WHERE NOT EXISTS (SELECT 1 FROM companies c WHERE c.ticker = u.ticker AND c.sector IS NOT NULL AND c.sector <> '' AND c.sector <> 'N/A')
