-- Level of every sector on each date of 2009-2018: the latest closes of its tickers so far in the year, carried
-- forward to every date of the sector, by their first closes of the year.
WITH days AS (
    SELECT ticker, date, CAST(year(date) AS INTEGER) AS year, min(close) AS low, max(close) AS high
    FROM quotes
    WHERE ticker IS NOT NULL AND close IS NOT NULL AND date >= DATE '2009-01-01' AND date < DATE '2019-01-01'
    GROUP BY ticker, date
), sectors AS (
    SELECT DISTINCT ticker, sector FROM companies WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'
), starts AS (
    SELECT ticker, year, date AS first_date, low AS first_close FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY date) AS n FROM days
    ) WHERE n = 1
), sector_dates AS (
    SELECT DISTINCT s.sector, d.year, d.date FROM days d JOIN sectors s ON s.ticker = d.ticker
), carried AS (
    SELECT t.sector, t.date, f.first_close,
           last_value(d.high IGNORE NULLS) OVER (PARTITION BY t.sector, f.ticker, t.year ORDER BY t.date
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS current_close
    FROM sector_dates t JOIN sectors s ON s.sector = t.sector
    JOIN starts f ON f.ticker = s.ticker AND f.year = t.year AND f.first_date <= t.date
    LEFT JOIN days d ON d.ticker = f.ticker AND d.date = t.date
)
SELECT sector, date, count(*) AS members, sum(current_close) * 100 / nullif(sum(first_close), 0) AS index_level
FROM carried GROUP BY sector, date
