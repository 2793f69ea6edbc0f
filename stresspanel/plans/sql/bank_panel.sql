-- Bank panel from the merged_filings view.
WITH kept AS (
  SELECT CERT, YEAR, NAME, STNAME, ASSET, NETINC, DEP, NIM,
         CASE WHEN ASSET <> 0 THEN NETINC / ASSET END AS ROA
  FROM merged_filings WHERE ASSET IS NOT NULL AND NETINC IS NOT NULL
),
lagged AS (
  SELECT *, lag(ROA) OVER w AS ROA_L1, ROA - lag(ROA) OVER w AS DROA, lag(ROA) OVER w - lag(ROA, 2) OVER w AS DROA_L1,
         lag(ASSET) OVER w AS ASSET_L1, lag(DEP) OVER w AS DEP_L1, lag(NIM) OVER w AS NIM_L1
  FROM kept WINDOW w AS (PARTITION BY CERT ORDER BY YEAR)
),
g AS (
  SELECT *, CASE WHEN ASSET_L1 <> 0 THEN (ASSET - ASSET_L1) / ASSET_L1 END AS DASSET,
         CASE WHEN DEP_L1 <> 0 THEN (DEP - DEP_L1) / DEP_L1 END AS DDEP,
         CASE WHEN NIM_L1 <> 0 THEN (NIM - NIM_L1) / NIM_L1 END AS DNIM,
         quantile_cont(DROA, 0.2) OVER (PARTITION BY CERT) AS q
  FROM lagged
)
SELECT CERT, YEAR, NAME, STNAME, ASSET, NETINC, DEP, NIM, ROA, ROA_L1, DROA, DROA_L1, ASSET_L1, DASSET, DEP_L1, DDEP,
       NIM_L1, DNIM, CASE WHEN DROA < q THEN 1 ELSE 0 END AS bad_year,
       CASE WHEN DROA < 0 THEN -DROA WHEN DROA >= 0 THEN 0.0 END AS severity
FROM g
