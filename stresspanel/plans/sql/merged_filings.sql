-- Current filings: latest filing per bank and year.
WITH parsed AS (
  SELECT DISTINCT CERT,
    CASE WHEN TRY_CAST(YEAR AS DOUBLE) = floor(TRY_CAST(YEAR AS DOUBLE)) AND abs(TRY_CAST(YEAR AS DOUBLE)) < 2147483648
         THEN CAST(TRY_CAST(YEAR AS DOUBLE) AS INTEGER) END AS YEAR,
    NAME,
    regexp_replace(STNAME, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS STNAME,
    CASE WHEN isfinite(ASSET) THEN ASSET END AS ASSET,
    CASE WHEN isfinite(NETINC) THEN NETINC END AS NETINC,
    CASE WHEN isfinite(DEP) THEN DEP END AS DEP,
    CASE WHEN isfinite(NIM) THEN NIM END AS NIM,
    FILED_AT
  FROM call_reports
)
SELECT CERT, YEAR, arg_max(NAME, FILED_AT) AS NAME, arg_max(STNAME, FILED_AT) AS STNAME,
       arg_max(ASSET, FILED_AT) AS ASSET, arg_max(NETINC, FILED_AT) AS NETINC, arg_max(DEP, FILED_AT) AS DEP,
       arg_max(NIM, FILED_AT) AS NIM, max(FILED_AT) AS FILED_AT, count(DISTINCT FILED_AT) AS n_filings
FROM parsed WHERE YEAR IS NOT NULL
GROUP BY CERT, YEAR
