-- Runs of consecutive years in which a pair was similar: a run starts where the year before is missing.
WITH by_year AS (
    WITH usable AS (
        SELECT ticker, date, close AS price, CAST(year(date) AS INTEGER) AS year,
               CAST(month(date) AS INTEGER) AS month
        FROM quotes
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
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
    ), matches AS (
        SELECT a.year, a.ticker AS ticker_a, b.ticker AS ticker_b, a.month, a.pct AS pct_a, b.pct AS pct_b
        FROM monthly a JOIN monthly b ON a.year = b.year AND a.month = b.month AND a.ticker < b.ticker
        WHERE abs(a.pct - b.pct) <= 0.5
    ), pairs AS (
        SELECT year, ticker_a, ticker_b FROM matches GROUP BY year, ticker_a, ticker_b HAVING count(*) = 12
    ), rows AS (
        SELECT m.* FROM matches m
        JOIN pairs p ON m.year = p.year AND m.ticker_a = p.ticker_a AND m.ticker_b = p.ticker_b
    )
    SELECT year, ticker_a, ticker_b, month, pct_a, pct_b FROM rows
), pair_years AS (
    SELECT DISTINCT ticker_a, ticker_b, year FROM by_year
), starts AS (
    SELECT * FROM pair_years p WHERE NOT EXISTS (
        SELECT 1 FROM pair_years q WHERE q.ticker_a = p.ticker_a AND q.ticker_b = p.ticker_b AND q.year = p.year - 1)
), ends AS (
    SELECT * FROM pair_years p WHERE NOT EXISTS (
        SELECT 1 FROM pair_years q WHERE q.ticker_a = p.ticker_a AND q.ticker_b = p.ticker_b AND q.year = p.year + 1)
)
SELECT s.ticker_a, s.ticker_b, s.year AS first_year, min(e.year) AS last_year, CAST(min(e.year) - s.year + 1 AS INTEGER) AS years
FROM starts s JOIN ends e ON e.ticker_a = s.ticker_a AND e.ticker_b = s.ticker_b AND e.year >= s.year
GROUP BY s.ticker_a, s.ticker_b, s.year
