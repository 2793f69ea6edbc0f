-- Tickers with at least one percent of a year's parsed headlines (exact counts), from the headline_dates view.
WITH per AS (SELECT YEAR, stock, count(*) AS count FROM headline_dates WHERE YEAR IS NOT NULL GROUP BY ALL),
tot AS (SELECT YEAR, sum(count) AS n FROM per GROUP BY YEAR)
SELECT p.YEAR, p.stock, p.count FROM per p JOIN tot t USING (YEAR) WHERE p.count >= 0.01 * t.n
