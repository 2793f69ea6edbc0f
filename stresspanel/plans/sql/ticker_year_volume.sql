-- Parsed headlines per ticker and year with share and rank, from the headline_dates view.
WITH per AS (
  SELECT stock, YEAR, count(*) AS headlines FROM headline_dates WHERE YEAR IS NOT NULL GROUP BY ALL
)
SELECT stock, YEAR, headlines, headlines / sum(headlines) OVER (PARTITION BY YEAR) AS share,
       CAST(row_number() OVER (PARTITION BY YEAR ORDER BY headlines DESC, stock) AS INTEGER) AS rank
FROM per
