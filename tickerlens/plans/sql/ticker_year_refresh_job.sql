-- Yearly figures, before and after the merge, of tickers and years with landed prices.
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
    WITH usable AS (
        SELECT ticker, date, close, volume, high, low, open, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
        FROM quotes
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
    ), span AS (
        SELECT ticker, year, min(date) AS first_date, max(date) AS last_date,
               CAST(sum(volume) AS BIGINT) AS volume
        FROM usable GROUP BY ticker, year
    ), ends AS (
        SELECT s.ticker, s.year,
               min(CASE WHEN u.date = s.first_date THEN u.close END) AS first_close,
               max(CASE WHEN u.date = s.last_date THEN u.close END) AS last_close
        FROM span s JOIN usable u ON u.ticker = s.ticker AND u.year = s.year
        GROUP BY s.ticker, s.year
    )
    SELECT s.ticker, s.year, s.first_date, s.last_date, e.first_close, e.last_close,
           round(((e.last_close - e.first_close) / nullif(e.first_close, 0) * 100) * 100) / 100 + 0.0 AS pct_change, s.volume
    FROM span s JOIN ends e ON e.ticker = s.ticker AND e.year = s.year
), new AS (
    WITH usable AS (
        SELECT ticker, date, close, volume, high, low, open, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
        FROM merged
        WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
    ), span AS (
        SELECT ticker, year, min(date) AS first_date, max(date) AS last_date,
               CAST(sum(volume) AS BIGINT) AS volume
        FROM usable GROUP BY ticker, year
    ), ends AS (
        SELECT s.ticker, s.year,
               min(CASE WHEN u.date = s.first_date THEN u.close END) AS first_close,
               max(CASE WHEN u.date = s.last_date THEN u.close END) AS last_close
        FROM span s JOIN usable u ON u.ticker = s.ticker AND u.year = s.year
        GROUP BY s.ticker, s.year
    )
    SELECT s.ticker, s.year, s.first_date, s.last_date, e.first_close, e.last_close,
           round(((e.last_close - e.first_close) / nullif(e.first_close, 0) * 100) * 100) / 100 + 0.0 AS pct_change, s.volume
    FROM span s JOIN ends e ON e.ticker = s.ticker AND e.year = s.year
), touched AS (
    SELECT ticker, CAST(year(date) AS INTEGER) AS year, count(*) AS landed_dates FROM latest GROUP BY ALL
)
SELECT t.ticker, t.year, t.landed_dates, o.first_close AS old_first_close, n.first_close AS new_first_close, o.last_close AS old_last_close, n.last_close AS new_last_close, o.pct_change AS old_pct_change, n.pct_change AS new_pct_change, o.volume AS old_volume, n.volume AS new_volume
FROM touched t LEFT JOIN old o ON o.ticker = t.ticker AND o.year = t.year
LEFT JOIN new n ON n.ticker = t.ticker AND n.year = t.year
