-- Saved tuple-notation records of joined prices as typed rows; blank lines give none.
WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t FROM tuple_dump
), parts AS (
    SELECT file_name, line_no,
           list_transform(string_split(regexp_replace(regexp_replace(t, '^\(', ''), '\)$', ''), ','),
                          lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
    FROM lines WHERE t <> ''
), vals AS (
    SELECT file_name, line_no,
           list_transform(p, lambda x: CASE WHEN x = 'None' THEN NULL
                                       WHEN starts_with(x, '''') THEN regexp_extract(x, '^''(.*)''$', 1)
                                       ELSE x END) AS v
    FROM parts
)
SELECT file_name, line_no, v[1] AS ticker, TRY_CAST(v[2] AS DOUBLE) AS close,
       TRY_CAST(v[3] AS DOUBLE) AS volume, TRY_CAST(v[4] AS DATE) AS date, v[5] AS sector
FROM vals
