-- Per sector, year 2009-2018 and member ticker: first and last close, rounded yearly change and
-- total volume.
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
)
SELECT sector, year, ticker, first_close, last_close, pct_change, volume FROM members
