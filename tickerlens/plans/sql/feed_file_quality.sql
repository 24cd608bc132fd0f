-- Per landed price file: number of lines, headers, blank lines, lines with other than 8 fields,
-- lines with a bad value, loaded lines, and lines whose exact text arrived earlier.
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
), classified AS (
    SELECT *,
           CASE WHEN t = '' THEN 'blank'
                WHEN p[1] = 'ticker' THEN 'header'
                WHEN n <> 8 THEN 'field_count'
                WHEN ticker IS NULL
                  OR (p[2] <> '' AND open IS NULL) OR (p[3] <> '' AND close IS NULL)
                  OR (p[4] <> '' AND adj_close IS NULL) OR (p[5] <> '' AND low IS NULL)
                  OR (p[6] <> '' AND high IS NULL) OR (p[7] <> '' AND volume IS NULL)
                  OR (p[8] <> '' AND date IS NULL) THEN 'bad_value'
                ELSE 'ok'
           END AS kind,
           min(seq) OVER (PARTITION BY line) AS first_seq
    FROM parsed
), arrivals AS (
    SELECT file_name, min(arrived_at) AS arrived_at FROM quote_feed GROUP BY file_name
)
SELECT c.file_name, a.arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'blank') AS blank,
       count(*) FILTER (WHERE kind = 'field_count') AS field_count,
       count(*) FILTER (WHERE kind = 'bad_value') AS bad_value,
       count(*) FILTER (WHERE kind = 'ok') AS loaded,
       count(*) FILTER (WHERE kind NOT IN ('header', 'blank') AND seq > first_seq) AS resent
FROM classified c JOIN arrivals a ON a.file_name = c.file_name
GROUP BY c.file_name, a.arrived_at
ORDER BY c.file_name
