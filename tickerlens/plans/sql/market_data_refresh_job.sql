-- What each landed line was, which keys of the given tables it replaced or added, and the merged tables' rows.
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
), price_kinds AS (
    SELECT CASE WHEN t = '' THEN 'blank' WHEN p[1] = 'ticker' THEN 'headers'
                WHEN n <> 8 OR ticker IS NULL OR date IS NULL THEN 'rejected' ELSE 'accepted' END AS kind
    FROM parsed
), company_kinds AS (
    SELECT CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN 'blank'
                WHEN regexp_matches(line, '^("ticker"|ticker)(,|$)') THEN 'headers'
                WHEN EXISTS (SELECT 1 FROM company_loaded c
                             WHERE c.file_name = l.file_name AND c.line_no = l.line_no AND c.ticker IS NOT NULL) THEN 'accepted'
                ELSE 'rejected' END AS kind
    FROM company_lines l
), kinds AS (
    SELECT 'prices' AS source, kind FROM price_kinds UNION ALL SELECT 'companies', kind FROM company_kinds
), counts AS (
    SELECT s.source, count(kind) AS lines, count(*) FILTER (kind = 'blank') AS blank,
           count(*) FILTER (kind = 'headers') AS headers, count(*) FILTER (kind = 'rejected') AS rejected,
           count(*) FILTER (kind = 'accepted') AS accepted
    FROM (VALUES ('prices'), ('companies')) s(source) LEFT JOIN kinds k ON k.source = s.source GROUP BY s.source
), key_counts AS (
    SELECT 'prices' AS source,
           (SELECT count(*) FROM latest l WHERE EXISTS (SELECT 1 FROM quotes q WHERE q.ticker = l.ticker AND q.date = l.date)) AS held,
           (SELECT count(*) FROM latest) AS landed, (SELECT count(*) FROM merged) AS table_rows
    UNION ALL
    SELECT 'companies',
           (SELECT count(*) FROM latest_company l WHERE EXISTS (SELECT 1 FROM companies c WHERE c.ticker = l.ticker)),
           (SELECT count(*) FROM latest_company), (SELECT count(*) FROM merged_companies)
)
SELECT c.*, k.held AS replaced_keys, k.landed - k.held AS new_keys, k.table_rows
FROM counts c JOIN key_counts k ON k.source = c.source
