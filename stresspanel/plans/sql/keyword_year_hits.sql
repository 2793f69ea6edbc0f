-- Hits per policy keyword and year, from the policy_headline_filter view.
WITH kw(keyword) AS (VALUES ('fdic'), ('sec'), ('fed'), ('regulation'), ('bank run'), ('regional bank'), ('stress test')),
hits AS (
  SELECT k.keyword, p.YEAR, count(*) AS hits
  FROM policy_headline_filter p JOIN kw k ON contains(lower(p.title), k.keyword)
  GROUP BY ALL
)
SELECT h.keyword, h.YEAR, h.hits, h.hits / t.n AS share
FROM hits h JOIN (SELECT YEAR, count(*) AS n FROM policy_headline_filter GROUP BY YEAR) t USING (YEAR)
