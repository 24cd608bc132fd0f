-- Lifetime summary per ticker: first and last trading date, change from the lowest close on the
-- first date to the highest close on the last date, highest high and lowest low.
WITH usable AS (
    SELECT * FROM quotes WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
), span AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
           max(high) AS max_high, min(low) AS min_low
    FROM usable GROUP BY ticker
), first_close AS (
    SELECT u.ticker, min(u.close) AS price
    FROM usable u JOIN span s ON u.ticker = s.ticker AND u.date = s.first_date GROUP BY u.ticker
), last_close AS (
    SELECT u.ticker, max(u.close) AS price
    FROM usable u JOIN span s ON u.ticker = s.ticker AND u.date = s.last_date GROUP BY u.ticker
)
SELECT s.ticker, s.first_date, s.last_date,
       round((l.price - f.price) / nullif(f.price, 0) * 100 * 100) / 100 + 0.0 AS pct_change,
       s.max_high, s.min_low
FROM span s JOIN first_close f ON s.ticker = f.ticker JOIN last_close l ON s.ticker = l.ticker
ORDER BY s.last_date DESC, s.ticker
