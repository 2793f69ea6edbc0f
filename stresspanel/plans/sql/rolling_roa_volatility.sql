-- Three-row ROA volatility per state, from the state panel view.
SELECT STNAME, YEAR, ROA,
       CAST(count(ROA) OVER w AS INTEGER) AS n_obs,
       CASE WHEN count(ROA) OVER w > 0 THEN avg(ROA) OVER w END AS roa_mean,
       CASE WHEN count(ROA) OVER w >= 3 THEN stddev_samp(ROA) OVER w END AS roa_vol
FROM state_panel
WINDOW w AS (PARTITION BY STNAME ORDER BY YEAR ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
