-- Publication instant, UTC year and parse flag per headline, from the headline_dates view.
SELECT headline_id, CAST(timezone('UTC', published_tz) AS TIMESTAMP) AS published_at, YEAR,
       published_tz IS NOT NULL AS ok
FROM headline_dates
