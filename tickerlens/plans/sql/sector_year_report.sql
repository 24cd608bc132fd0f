-- Per sector and year 2009-2018: change of the summed first and last closes of member tickers,
-- the member with the highest rounded change and the member with the largest total volume
-- (NULLs last, ties to the smallest ticker).
WITH usable AS (
    SELECT ticker, date, close, volume, CAST(year(date) AS INTEGER) AS year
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
    SELECT c.sector, e.year, e.ticker, e.first_close, e.last_close, e.volume,
           round((e.last_close - e.first_close) / nullif(e.first_close, 0) * 100 * 100) / 100 + 0.0
               AS pct_change
    FROM ends e JOIN sectors c ON e.ticker = c.ticker
), sector_change AS (
    SELECT sector, year,
           round((sum(last_close) - sum(first_close)) / nullif(sum(first_close), 0) * 100 * 100) / 100
               + 0.0 AS sector_pct_change
    FROM members GROUP BY sector, year
), gainer AS (
    SELECT sector, year, ticker AS top_gainer, pct_change AS top_gainer_pct,
           row_number() OVER (PARTITION BY sector, year
                              ORDER BY pct_change DESC NULLS LAST, ticker) AS rn
    FROM members
), leader AS (
    SELECT sector, year, ticker AS top_volume_ticker, volume AS top_volume,
           row_number() OVER (PARTITION BY sector, year ORDER BY volume DESC NULLS LAST, ticker) AS rn
    FROM members
)
SELECT c.sector, c.year, c.sector_pct_change, g.top_gainer, g.top_gainer_pct,
       l.top_volume_ticker, l.top_volume
FROM sector_change c
JOIN gainer g ON g.sector = c.sector AND g.year = c.year AND g.rn = 1
JOIN leader l ON l.sector = c.sector AND l.year = c.year AND l.rn = 1
ORDER BY c.sector, c.year
