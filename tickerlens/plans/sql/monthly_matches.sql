-- Per month of 2017, every ordered pair of distinct tickers whose changes both exist and differ
-- by at most 0.5 points; other months do not matter.
WITH usable AS (
    SELECT ticker, date, close AS price, CAST(year(date) AS INTEGER) AS year,
           CAST(month(date) AS INTEGER) AS month
    FROM quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
      AND date >= DATE '2017-01-01' AND date < DATE '2018-01-01'
), span AS (
    SELECT ticker, year, month, min(date) AS first_date, max(date) AS last_date
    FROM usable GROUP BY ticker, year, month
), changes AS (
    SELECT s.ticker, s.year, s.month, (max(CASE WHEN u.date = s.last_date THEN u.price END) - min(CASE WHEN u.date = s.first_date THEN u.price END)) / nullif(min(CASE WHEN u.date = s.first_date THEN u.price END), 0) * 100 AS pct
    FROM span s JOIN usable u ON u.ticker = s.ticker AND u.year = s.year AND u.month = s.month
    GROUP BY s.ticker, s.year, s.month
), complete AS (
    SELECT ticker, year FROM changes WHERE pct IS NOT NULL GROUP BY ticker, year HAVING count(*) = 12
), monthly AS (
    SELECT c.* FROM changes c JOIN complete k ON c.ticker = k.ticker AND c.year = k.year
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.month, a.pct AS pct_a, b.pct AS pct_b
FROM changes a JOIN changes b ON a.month = b.month AND a.ticker <> b.ticker
WHERE a.pct IS NOT NULL AND b.pct IS NOT NULL AND abs(a.pct - b.pct) <= 0.5
