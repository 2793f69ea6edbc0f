-- Names failing the exact state-to-region match, with a case-insensitive match, from the state panel view.
WITH p AS (SELECT DISTINCT STNAME AS name FROM state_panel),
r AS (
  SELECT DISTINCT regexp_replace(NAME, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS name
  FROM regions
)
SELECT 'panel' AS side, p.name, min(r.name) AS other
FROM p LEFT JOIN r ON lower(p.name) = lower(r.name)
WHERE p.name NOT IN (SELECT name FROM r)
GROUP BY p.name
UNION ALL
SELECT 'regions' AS side, r.name, min(p.name) AS other
FROM r LEFT JOIN p ON lower(r.name) = lower(p.name)
WHERE r.name NOT IN (SELECT name FROM p)
GROUP BY r.name
