-- The year range of headlines to score, from the state panel view.
SELECT CAST(coalesce(max(YEAR) - 10, 2010) AS INTEGER) AS lo, CAST(coalesce(max(YEAR), 2024) AS INTEGER) AS hi
FROM state_panel
