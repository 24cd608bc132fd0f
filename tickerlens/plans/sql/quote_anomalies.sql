-- Price rows with suspicious values and the list of their issues: a missing value, a zero open,
-- close or low, high below low, a weekend date, or a ticker with lower-case letters or outer spaces.
WITH flagged AS (
    SELECT ticker, date, open, close, low, high, volume,
           list_filter([
               CASE WHEN open IS NULL OR close IS NULL OR adj_close IS NULL OR low IS NULL
                         OR high IS NULL OR volume IS NULL OR date IS NULL THEN 'missing_value' END,
               CASE WHEN open = 0 OR close = 0 OR low = 0 THEN 'zero_price' END,
               CASE WHEN high < low THEN 'high_below_low' END,
               CASE WHEN dayofweek(date) IN (0, 6) THEN 'weekend_date' END,
               CASE WHEN ticker <> upper(trim(ticker)) THEN 'untidy_ticker' END
           ], lambda x: x IS NOT NULL) AS issues
    FROM quotes
)
SELECT * FROM flagged WHERE len(issues) > 0
