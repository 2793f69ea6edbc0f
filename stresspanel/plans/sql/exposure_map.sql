-- Bad-year share 2014-2020 per region with the overall maximum, from the state panel view.
WITH shares AS (
  SELECT STNAME, avg(bad_year) AS bad_year_share FROM state_panel WHERE YEAR BETWEEN 2014 AND 2020 GROUP BY STNAME
),
r AS (
  SELECT regexp_replace(NAME, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS NAME, STUSPS
  FROM regions
)
SELECT r.NAME, r.STUSPS, s.bad_year_share, max(s.bad_year_share) OVER () AS max_share
FROM r LEFT JOIN shares s ON s.STNAME = r.NAME
