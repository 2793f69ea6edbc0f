-- Last year with a scorable row, else the last panel year, from the state panel and policy_news_volume views.
SELECT CAST(coalesce(
  max(CASE WHEN ROA_L1 IS NOT NULL AND DROA_L1 IS NOT NULL AND DASSET IS NOT NULL AND DDEP IS NOT NULL
            AND DBANKS IS NOT NULL AND NIM IS NOT NULL AND severity IS NOT NULL
            AND YEAR IN (SELECT YEAR FROM policy_news_volume) THEN YEAR END),
  max(YEAR)) AS INTEGER) AS year
FROM state_panel
