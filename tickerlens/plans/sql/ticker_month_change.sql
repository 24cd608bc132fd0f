-- Per ticker and calendar month: first and last trading date, lowest close on the first date,
-- highest close on the last date and the unrounded percent change inside the month.
WITH usable AS (
    SELECT ticker, date, close, volume, high, low, open, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
    FROM quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
), span AS (
    SELECT ticker, year, month, min(date) AS first_date, max(date) AS last_date
    FROM usable GROUP BY ticker, year, month
), ends AS (
    SELECT s.ticker, s.year, s.month,
           min(CASE WHEN u.date = s.first_date THEN u.close END) AS first_close,
           max(CASE WHEN u.date = s.last_date THEN u.close END) AS last_close
    FROM span s JOIN usable u ON u.ticker = s.ticker AND u.year = s.year AND u.month = s.month
    GROUP BY s.ticker, s.year, s.month
)
SELECT s.ticker, s.year, s.month, s.first_date, s.last_date, e.first_close, e.last_close,
       (e.last_close - e.first_close) / nullif(e.first_close, 0) * 100 AS pct_change
FROM span s JOIN ends e ON e.ticker = s.ticker AND e.year = s.year AND e.month = s.month
