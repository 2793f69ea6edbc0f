-- Per-bank downturn record 2014-2020, from the bank_panel view.
SELECT CERT, count(*) AS n_years, sum(bad_year) AS bad_year_count, sum(bad_year) / count(*) AS bad_year_share,
       avg(ROA) AS avg_roa, avg(DROA) AS avg_droa, avg(severity) AS avg_severity,
       sum(severity) AS cumulative_negative_droa, min(DROA) AS worst_droa,
       avg(CASE WHEN bad_year = 1 THEN severity END) AS avg_severity_bad_year,
       arg_min(YEAR, struct_pack(d := DROA, y := YEAR)) FILTER (WHERE DROA IS NOT NULL) AS worst_year,
       min(DROA) AS worst_droa_year_value
FROM bank_panel WHERE YEAR BETWEEN 2014 AND 2020 GROUP BY CERT
