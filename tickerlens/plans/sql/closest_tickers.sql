-- The ten tickers whose monthly changes in 2017 were closest to each ticker's, by comparing all pairs.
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
), distances AS (
    SELECT a.ticker, b.ticker AS neighbour, max(abs(a.pct - b.pct)) AS distance
    FROM monthly a JOIN monthly b ON a.month = b.month AND a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
), ranked AS (
    SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY distance, neighbour) AS INTEGER) AS neighbour_rank,
           neighbour, distance
    FROM distances
)
SELECT ticker, neighbour_rank, neighbour, distance FROM ranked WHERE neighbour_rank <= 10
