-- Lifetime summary per ticker over the landed price lines parsed with the fixed price schema.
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
), usable AS (
    SELECT * FROM loaded WHERE ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL
), span AS (
    SELECT ticker, min(date) AS first_date, max(date) AS last_date,
           max(high) AS max_high, min(low) AS min_low
    FROM usable GROUP BY ticker
), ends AS (
    SELECT s.ticker,
           min(CASE WHEN u.date = s.first_date THEN u.close END) AS first_close,
           max(CASE WHEN u.date = s.last_date THEN u.close END) AS last_close
    FROM span s JOIN usable u ON u.ticker = s.ticker GROUP BY s.ticker
), summary AS (
    SELECT s.ticker, s.first_date, s.last_date,
           round(((e.last_close - e.first_close) / nullif(e.first_close, 0) * 100) * 100) / 100 + 0.0 AS pct_change, s.max_high, s.min_low
    FROM span s JOIN ends e ON e.ticker = s.ticker
)
SELECT * FROM summary ORDER BY last_date DESC, ticker
