-- Rows per year of the holdout split, from the state panel and policy_news_volume views.
WITH rows AS (
  SELECT YEAR, count(*) AS rows FROM state_panel
  WHERE severity IS NOT NULL AND YEAR IN (SELECT YEAR FROM policy_news_volume)
  GROUP BY YEAR
)
SELECT YEAR, CASE WHEN YEAR = (SELECT max(YEAR) FROM rows) THEN 'test' ELSE 'train' END AS role, rows FROM rows
