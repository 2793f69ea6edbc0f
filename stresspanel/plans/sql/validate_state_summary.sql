-- Reason each raw state-year row cannot enter the panel, and key conflicts among passing rows.
WITH rows AS (
  SELECT
    NULLIF(regexp_replace(STNAME, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '') AS STNAME,
    YEAR AS YEAR_raw,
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
checked AS (
  SELECT *, CASE WHEN STNAME IS NULL THEN 'missing_name' WHEN YEAR IS NULL THEN 'bad_year'
                 WHEN ASSET IS NULL THEN 'missing_asset' WHEN NETINC IS NULL THEN 'missing_netinc' END AS reason
  FROM rows
),
versions AS (
  SELECT STNAME, YEAR, count(DISTINCT (ASSET, NETINC, DEP, BANKS, NIM, EQ, LNLSNET)) AS n
  FROM checked WHERE reason IS NULL GROUP BY ALL
)
SELECT c.STNAME, c.YEAR_raw, c.YEAR, c.reason, coalesce(c.reason IS NULL AND v.n > 1, false) AS conflict
FROM checked c LEFT JOIN versions v ON c.STNAME = v.STNAME AND c.YEAR = v.YEAR
