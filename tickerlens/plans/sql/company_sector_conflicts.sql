-- Tickers whose company rows give two or more distinct known sectors, listed in ascending order,
-- with the count of all their company rows.
SELECT ticker,
       array_agg(DISTINCT sector ORDER BY sector) FILTER (WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A') AS sectors,
       count(*) AS company_rows
FROM companies
GROUP BY ticker
HAVING count(DISTINCT sector) FILTER (WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A') >= 2
