-- Landed lines whose exact text already arrived at a smaller seq, with the first such seq;
-- header and blank lines ignored.
WITH lines AS (
    SELECT seq, file_name, line_no, line, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM quote_feed
), kept AS (
    SELECT *, min(seq) OVER (PARTITION BY line) AS first_seq FROM lines
    WHERE t <> '' AND split_part(t, ',', 1) <> 'ticker'
)
SELECT seq, file_name, line_no, first_seq FROM kept WHERE seq > first_seq
