-- State-year panel: cleaned fundamentals, lags, growth, tail labels, severity.
WITH cleaned AS (
  SELECT
    NULLIF(regexp_replace(STNAME, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '') AS STNAME,
    CASE WHEN TRY_CAST(YEAR AS DOUBLE) = floor(TRY_CAST(YEAR AS DOUBLE)) AND abs(TRY_CAST(YEAR AS DOUBLE)) < 2147483648
         THEN CAST(TRY_CAST(YEAR AS DOUBLE) AS INTEGER) END AS YEAR,
    CASE WHEN isfinite(ASSET) THEN ASSET END AS ASSET,
    CASE WHEN isfinite(NETINC) THEN NETINC END AS NETINC,
    CASE WHEN isfinite(DEP) THEN DEP END AS DEP,
    CASE WHEN isfinite(BANKS) THEN BANKS END AS BANKS,
    CASE WHEN isfinite(NIM) THEN NIM END AS NIM,
    CASE WHEN isfinite(EQ) THEN EQ END AS EQ,
    CASE WHEN isfinite(LNLSNET) THEN LNLSNET END AS LNLSNET
  FROM state_summary
),
versions AS (
  SELECT DISTINCT * FROM cleaned
  WHERE STNAME IS NOT NULL AND YEAR IS NOT NULL AND ASSET IS NOT NULL AND NETINC IS NOT NULL
),
kept AS (
  SELECT * FROM versions
  WHERE (STNAME, YEAR) IN (SELECT (STNAME, YEAR) FROM versions GROUP BY STNAME, YEAR HAVING count(*) = 1)
),
roa AS (
  SELECT *, CASE WHEN ASSET <> 0 THEN NETINC / ASSET END AS ROA FROM kept
),
lagged AS (
  SELECT *,
    lag(ROA) OVER w AS ROA_L1,
    ROA - lag(ROA) OVER w AS DROA,
    lag(ROA) OVER w - lag(ROA, 2) OVER w AS DROA_L1,
    lag(ASSET) OVER w AS ASSET_L1,
    lag(DEP) OVER w AS DEP_L1,
    lag(BANKS) OVER w AS BANKS_L1,
    lag(NIM) OVER w AS NIM_L1
  FROM roa
  WINDOW w AS (PARTITION BY STNAME ORDER BY YEAR)
),
growth AS (
  SELECT *,
    CASE WHEN ASSET_L1 <> 0 THEN (ASSET - ASSET_L1) / ASSET_L1 END AS DASSET,
    CASE WHEN DEP_L1 <> 0 THEN (DEP - DEP_L1) / DEP_L1 END AS DDEP,
    CASE WHEN BANKS_L1 <> 0 THEN (BANKS - BANKS_L1) / BANKS_L1 END AS DBANKS,
    CASE WHEN NIM_L1 <> 0 THEN (NIM - NIM_L1) / NIM_L1 END AS DNIM,
    quantile_cont(DROA, 0.2) OVER (PARTITION BY STNAME) AS q
  FROM lagged
)
SELECT STNAME, YEAR, ASSET, NETINC, DEP, BANKS, NIM, EQ, LNLSNET, ROA, ROA_L1, DROA, DROA_L1,
       ASSET_L1, DASSET, DEP_L1, DDEP, BANKS_L1, DBANKS, NIM_L1, DNIM,
       CASE WHEN DROA < q THEN 1 ELSE 0 END AS bad_year,
       CASE WHEN DROA < 0 THEN -DROA WHEN DROA >= 0 THEN 0.0 END AS severity
FROM growth
