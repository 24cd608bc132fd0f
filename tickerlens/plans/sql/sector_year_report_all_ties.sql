-- Sector-year report 2009-2018 keeping every tied best gainer and every tied volume leader, one
-- row per combination; when all values of a group are NULL, all its members tie.
WITH usable AS (
    SELECT ticker, date, close, volume, high, low, open, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
    FROM quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
      AND date >= DATE '2009-01-01' AND date < DATE '2019-01-01'
), span AS (
    SELECT ticker, year, min(date) AS first_date, max(date) AS last_date,
           CAST(sum(volume) AS BIGINT) AS volume
    FROM usable GROUP BY ticker, year
), ends AS (
    SELECT s.ticker, s.year, s.volume,
           min(CASE WHEN u.date = s.first_date THEN u.close END) AS first_close,
           max(CASE WHEN u.date = s.last_date THEN u.close END) AS last_close
    FROM span s JOIN usable u ON u.ticker = s.ticker AND u.year = s.year
    GROUP BY s.ticker, s.year, s.volume
), sectors AS (
    SELECT DISTINCT ticker, sector FROM companies
    WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'
), members AS (
    SELECT c.sector, e.year, e.ticker, e.first_close, e.last_close,
           round(((e.last_close - e.first_close) / nullif(e.first_close, 0) * 100) * 100) / 100 + 0.0 AS pct_change, e.volume
    FROM ends e JOIN sectors c ON e.ticker = c.ticker
), sector_change AS (
    SELECT sector, year, sum(first_close) AS first_sum, sum(last_close) AS last_sum,
           round(((sum(last_close) - sum(first_close)) / nullif(sum(first_close), 0) * 100) * 100) / 100 + 0.0 AS sector_pct_change
    FROM members GROUP BY sector, year
), best AS (
    SELECT sector, year, max(pct_change) AS pct, max(volume) AS vol FROM members GROUP BY sector, year
), gainers AS (
    SELECT m.sector, m.year, m.ticker AS top_gainer, m.pct_change AS top_gainer_pct
    FROM members m JOIN best b ON m.sector = b.sector AND m.year = b.year
    WHERE m.pct_change IS NOT DISTINCT FROM b.pct
), leaders AS (
    SELECT m.sector, m.year, m.ticker AS top_volume_ticker, m.volume AS top_volume
    FROM members m JOIN best b ON m.sector = b.sector AND m.year = b.year
    WHERE m.volume IS NOT DISTINCT FROM b.vol
)
SELECT c.sector, c.year, c.sector_pct_change, g.top_gainer, g.top_gainer_pct,
       l.top_volume_ticker, l.top_volume
FROM sector_change c
JOIN gainers g ON g.sector = c.sector AND g.year = c.year
JOIN leaders l ON l.sector = c.sector AND l.year = c.year
