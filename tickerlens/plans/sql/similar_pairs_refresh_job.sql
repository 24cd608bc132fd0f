-- Similar pairs of every year before and after the merge, with the largest monthly difference after it.
WITH lines AS (
    SELECT seq, file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM quote_feed
), split AS (
    SELECT *, string_split(t, ',') AS p FROM lines
), parsed AS (
    SELECT seq, file_name, line_no, line, t, len(p) AS n, p,
           nullif(p[1], '') AS ticker,
           CASE WHEN regexp_full_match(p[2], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p[2] AS DOUBLE) END AS open,
           CASE WHEN regexp_full_match(p[3], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p[3] AS DOUBLE) END AS close,
           CASE WHEN regexp_full_match(p[4], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p[4] AS DOUBLE) END AS adj_close,
           CASE WHEN regexp_full_match(p[5], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p[5] AS DOUBLE) END AS low,
           CASE WHEN regexp_full_match(p[6], '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p[6] AS DOUBLE) END AS high,
           CASE WHEN regexp_full_match(p[7], '-?[0-9]+') THEN TRY_CAST(p[7] AS BIGINT) END AS volume,
           CASE WHEN regexp_full_match(p[8], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(p[8] AS DATE) END
               AS date
    FROM split
), loaded AS (
    SELECT * FROM parsed WHERE t <> '' AND p[1] <> 'ticker' AND n = 8
), latest AS (
    SELECT ticker, open, close, adj_close, low, high, volume, date, seq FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY seq DESC) AS rn
        FROM loaded WHERE ticker IS NOT NULL AND date IS NOT NULL
    ) WHERE rn = 1
), merged AS (
    SELECT q.ticker, q.open, q.close, q.adj_close, q.low, q.high, q.volume, q.date FROM quotes q
    WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.ticker = q.ticker AND l.date = q.date)
    UNION ALL
    SELECT ticker, open, close, adj_close, low, high, volume, date FROM latest
), old AS (
    SELECT DISTINCT year, ticker_a, ticker_b FROM (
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
    )
), new AS (
    SELECT DISTINCT year, ticker_a, ticker_b FROM (
        WITH usable AS (
            SELECT ticker, date, close AS price, CAST(year(date) AS INTEGER) AS year,
                   CAST(month(date) AS INTEGER) AS month
            FROM merged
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
    )
), changes AS (
    WITH usable AS (
        SELECT ticker, date, close AS price, CAST(year(date) AS INTEGER) AS year,
               CAST(month(date) AS INTEGER) AS month
        FROM merged
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
    ), span AS (
        SELECT ticker, year, month, min(date) AS first_date, max(date) AS last_date
        FROM usable GROUP BY ticker, year, month
    ), changes AS (
        SELECT s.ticker, s.year, s.month, (max(CASE WHEN u.date = s.last_date THEN u.price END) - min(CASE WHEN u.date = s.first_date THEN u.price END)) / nullif(min(CASE WHEN u.date = s.first_date THEN u.price END), 0) * 100 AS pct
        FROM span s JOIN usable u ON u.ticker = s.ticker AND u.year = s.year AND u.month = s.month
        GROUP BY s.ticker, s.year, s.month
    )
    SELECT * FROM changes WHERE pct IS NOT NULL
), pairs AS (
    SELECT coalesce(o.year, n.year) AS year, coalesce(o.ticker_a, n.ticker_a) AS ticker_a, coalesce(o.ticker_b, n.ticker_b) AS ticker_b,
           CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' ELSE 'kept' END AS status
    FROM old o FULL JOIN new n ON o.year = n.year AND o.ticker_a = n.ticker_a AND o.ticker_b = n.ticker_b
), gaps AS (
    SELECT p.year, p.ticker_a, p.ticker_b, max(abs(a.pct - b.pct)) AS gap
    FROM pairs p JOIN changes a ON a.year = p.year AND a.ticker = p.ticker_a
    JOIN changes b ON b.year = p.year AND b.ticker = p.ticker_b AND b.month = a.month
    GROUP BY ALL HAVING count(*) = 12
)
SELECT p.*, g.gap AS new_gap FROM pairs p
LEFT JOIN gaps g ON g.year = p.year AND g.ticker_a = p.ticker_a AND g.ticker_b = p.ticker_b
