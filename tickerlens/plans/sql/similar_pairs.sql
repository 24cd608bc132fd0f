-- Pairs of tickers with a change in every month of 2017 whose monthly changes differ by at most
-- 0.5 points in all 12 months, one row per pair and month. Written as the plain monthly band
-- self-join followed by a count of matching months.
WITH usable AS (
    SELECT ticker, date, close, CAST(month(date) AS INTEGER) AS month
    FROM quotes
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
      AND date >= DATE '2017-01-01' AND date < DATE '2018-01-01'
), span AS (
    SELECT ticker, month, min(date) AS first_date, max(date) AS last_date FROM usable GROUP BY ticker, month
), changes AS (
    SELECT s.ticker, s.month,
           (max(CASE WHEN u.date = s.last_date THEN u.close END)
            - min(CASE WHEN u.date = s.first_date THEN u.close END))
           / nullif(min(CASE WHEN u.date = s.first_date THEN u.close END), 0) * 100 AS pct
    FROM span s JOIN usable u ON u.ticker = s.ticker AND u.month = s.month
    GROUP BY s.ticker, s.month
), complete AS (
    SELECT ticker FROM changes WHERE pct IS NOT NULL GROUP BY ticker HAVING count(*) = 12
), monthly AS (
    SELECT c.* FROM changes c JOIN complete k ON c.ticker = k.ticker
), matches AS (
    SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, a.month, a.pct AS pct_a, b.pct AS pct_b
    FROM monthly a JOIN monthly b ON a.month = b.month AND a.ticker < b.ticker
    WHERE abs(a.pct - b.pct) <= 0.5
), pairs AS (
    SELECT ticker_a, ticker_b FROM matches GROUP BY ticker_a, ticker_b HAVING count(*) = 12
)
SELECT m.ticker_a, m.ticker_b, m.month, m.pct_a, m.pct_b
FROM matches m JOIN pairs p ON m.ticker_a = p.ticker_a AND m.ticker_b = p.ticker_b
ORDER BY m.ticker_a, m.ticker_b, m.month
