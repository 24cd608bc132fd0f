-- Every distinct close a ticker shows on the first and on the last trading date of each month.
WITH usable AS (
    SELECT ticker, date, close, volume, high, low, open, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
    FROM quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
), span AS (
    SELECT ticker, year, month, min(date) AS first_date, max(date) AS last_date
    FROM usable GROUP BY ticker, year, month
)
SELECT u.ticker, u.year, u.month, 'first' AS edge, u.date, u.close
FROM usable u JOIN span s
  ON u.ticker = s.ticker AND u.year = s.year AND u.month = s.month AND u.date = s.first_date
UNION
SELECT u.ticker, u.year, u.month, 'last' AS edge, u.date, u.close
FROM usable u JOIN span s
  ON u.ticker = s.ticker AND u.year = s.year AND u.month = s.month AND u.date = s.last_date
