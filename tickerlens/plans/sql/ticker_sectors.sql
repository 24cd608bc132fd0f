-- Distinct ticker and sector pairs of companies with a known sector.
SELECT DISTINCT ticker, sector FROM companies
WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'
