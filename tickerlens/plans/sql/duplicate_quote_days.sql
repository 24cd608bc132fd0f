-- Ticker and date combinations reported more than once, with the row count, the number of
-- distinct closes and the close range.
SELECT ticker, date, count(*) AS "rows", count(DISTINCT close) AS distinct_closes,
       min(close) AS min_close, max(close) AS max_close
FROM quotes
WHERE ticker IS NOT NULL AND date IS NOT NULL
GROUP BY ticker, date
HAVING count(*) >= 2
