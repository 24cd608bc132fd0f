-- The 2009-2018 sector-year report over the price table merged with the landed price lines and
-- the company table merged with the landed company updates.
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
), company_valid AS (
    SELECT * FROM company_lines
    WHERE regexp_matches(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$') AND regexp_replace(line, '^\s+|\s+$', '', 'g') <> ''
), company_parsed AS (
    SELECT file_name, line_no, arrived_at,
           nullif(CASE WHEN starts_with(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 1), '"') THEN replace(regexp_extract(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 1), '^"(.*)"$', 1), '""', '"') ELSE regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 1) END, '') AS ticker,
           nullif(CASE WHEN starts_with(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 2), '"') THEN replace(regexp_extract(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 2), '^"(.*)"$', 1), '""', '"') ELSE regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 2) END, '') AS exchange,
           nullif(CASE WHEN starts_with(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 3), '"') THEN replace(regexp_extract(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 3), '^"(.*)"$', 1), '""', '"') ELSE regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 3) END, '') AS name,
           nullif(CASE WHEN starts_with(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 4), '"') THEN replace(regexp_extract(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 4), '^"(.*)"$', 1), '""', '"') ELSE regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 4) END, '') AS sector,
           nullif(CASE WHEN starts_with(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 5), '"') THEN replace(regexp_extract(regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 5), '^"(.*)"$', 1), '""', '"') ELSE regexp_extract(line, '^("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*),("(?:[^"]|"")*"|[^",]*)$', 5) END, '') AS industry
    FROM company_valid
), company_loaded AS (
    SELECT * FROM company_parsed WHERE ticker IS NULL OR ticker <> 'ticker'
), latest_company AS (
    SELECT ticker, exchange, name, sector, industry FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY arrived_at DESC, line_no DESC, file_name DESC) AS rn
        FROM company_loaded WHERE ticker IS NOT NULL
    ) WHERE rn = 1
), merged_companies AS (
    SELECT c.ticker, c.exchange, c.name, c.sector, c.industry FROM companies c
    WHERE NOT EXISTS (SELECT 1 FROM latest_company l WHERE l.ticker = c.ticker)
    UNION ALL
    SELECT * FROM latest_company
), usable AS (
    SELECT ticker, date, close, volume, high, low, open, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month
    FROM merged
    WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
      AND date >= DATE '2009-01-01' AND date < DATE '2019-01-01'
), span AS (
    SELECT ticker, year, min(date) AS first_date, max(date) AS last_date,
           CAST(sum(volume) AS BIGINT) AS volume
    FROM usable GROUP BY ticker, year
), ends AS (
    SELECT s.ticker, s.year, s.volume,
           min(CASE WHEN u.date = s.first_date THEN u.close END) AS first_close,
           max(CASE WHEN u.date = s.last_date THEN u.close END) AS last_close
    FROM span s JOIN usable u ON u.ticker = s.ticker AND u.year = s.year
    GROUP BY s.ticker, s.year, s.volume
), sectors AS (
    SELECT DISTINCT ticker, sector FROM merged_companies
    WHERE sector IS NOT NULL AND sector <> '' AND sector <> 'N/A'
), members AS (
    SELECT c.sector, e.year, e.ticker, e.first_close, e.last_close,
           round(((e.last_close - e.first_close) / nullif(e.first_close, 0) * 100) * 100) / 100 + 0.0 AS pct_change, e.volume
    FROM ends e JOIN sectors c ON e.ticker = c.ticker
), sector_change AS (
    SELECT sector, year, sum(first_close) AS first_sum, sum(last_close) AS last_sum,
           round(((sum(last_close) - sum(first_close)) / nullif(sum(first_close), 0) * 100) * 100) / 100 + 0.0 AS sector_pct_change
    FROM members GROUP BY sector, year
), gainer AS (
    SELECT sector, year, ticker AS top_gainer, pct_change AS top_gainer_pct,
           row_number() OVER (PARTITION BY sector, year ORDER BY pct_change DESC NULLS LAST, ticker) AS rn
    FROM members
), leader AS (
    SELECT sector, year, ticker AS top_volume_ticker, volume AS top_volume,
           row_number() OVER (PARTITION BY sector, year ORDER BY volume DESC NULLS LAST, ticker) AS rn
    FROM members
)
SELECT c.sector, c.year, c.sector_pct_change, g.top_gainer, g.top_gainer_pct,
       l.top_volume_ticker, l.top_volume
FROM sector_change c
JOIN gainer g ON g.sector = c.sector AND g.year = c.year AND g.rn = 1
JOIN leader l ON l.sector = c.sector AND l.year = c.year AND l.rn = 1
ORDER BY c.sector, c.year
