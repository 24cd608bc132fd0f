-- Every version of each company's record. A delivery opens a version unless it repeats what was open:
-- the delivery before it or, for a ticker's first delivery, its only listed record.
WITH company_valid AS (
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
), deliveries AS (
    SELECT ticker, exchange, name, sector, industry, arrived_at, row_number() OVER (PARTITION BY ticker ORDER BY arrived_at) AS n FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker, arrived_at ORDER BY line_no DESC, file_name DESC) AS rn
        FROM company_loaded WHERE ticker IS NOT NULL
    ) WHERE rn = 1
), listed AS (
    SELECT DISTINCT ticker, exchange, name, sector, industry FROM companies
), opened AS (
    SELECT d.* FROM deliveries d
    WHERE NOT EXISTS (SELECT 1 FROM deliveries e WHERE e.n = d.n - 1 AND e.ticker IS NOT DISTINCT FROM d.ticker AND e.exchange IS NOT DISTINCT FROM d.exchange AND e.name IS NOT DISTINCT FROM d.name AND e.sector IS NOT DISTINCT FROM d.sector AND e.industry IS NOT DISTINCT FROM d.industry)
      AND NOT (d.n = 1 AND (SELECT count(*) FROM listed l WHERE l.ticker = d.ticker) = 1
               AND EXISTS (SELECT 1 FROM listed l WHERE l.ticker IS NOT DISTINCT FROM d.ticker AND l.exchange IS NOT DISTINCT FROM d.exchange AND l.name IS NOT DISTINCT FROM d.name AND l.sector IS NOT DISTINCT FROM d.sector AND l.industry IS NOT DISTINCT FROM d.industry))
), versions AS (
    SELECT ticker, exchange, name, sector, industry, CAST(NULL AS TIMESTAMP) AS valid_from FROM listed
    UNION ALL
    SELECT ticker, exchange, name, sector, industry, arrived_at FROM opened
)
SELECT v.*, (SELECT min(o.arrived_at) FROM opened o
             WHERE o.ticker = v.ticker AND (v.valid_from IS NULL OR o.arrived_at > v.valid_from)) AS valid_to
FROM versions v
