-- Rule-based watchlist of five states per year, from the state panel view.
WITH picks AS (
  SELECT *, row_number() OVER (PARTITION BY YEAR ORDER BY DROA_L1, STNAME) AS r
  FROM state_panel WHERE DROA_L1 IS NOT NULL
),
chosen AS (
  SELECT YEAR, list(STNAME ORDER BY r) AS picked, sum(CASE WHEN bad_year = 1 THEN 1 ELSE 0 END) AS bad,
         coalesce(sum(severity), 0) AS sev
  FROM picks WHERE r <= 5 GROUP BY YEAR
),
totals AS (
  SELECT YEAR, sum(CASE WHEN bad_year = 1 THEN 1 ELSE 0 END) AS bad_all, sum(severity) AS sev_all
  FROM state_panel GROUP BY YEAR
)
SELECT c.YEAR, c.picked, CASE WHEN t.bad_all > 0 THEN c.bad / t.bad_all END AS recall,
       CASE WHEN t.sev_all <> 0 THEN c.sev / t.sev_all END AS captured_severity
FROM chosen c JOIN totals t USING (YEAR)
