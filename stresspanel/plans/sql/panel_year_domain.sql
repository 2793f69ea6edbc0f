-- Sorted distinct panel years with the first and last, from the state panel view.
SELECT coalesce(list_sort(list(DISTINCT YEAR)), []::INTEGER[]) AS years, min(YEAR) AS min_year, max(YEAR) AS max_year
FROM state_panel
