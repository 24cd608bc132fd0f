-- The latest delivered bar per ticker and date: the values of its landed line with the largest seq.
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
)
SELECT * FROM latest
