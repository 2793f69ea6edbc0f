-- Policy headlines inside the news window, from the headline_dates and news_window_bounds views.
SELECT h.headline_id, h.title, h.YEAR, h.stock
FROM headline_dates h, news_window_bounds b
WHERE regexp_matches(h.title, '(?i)fdic|sec|fed|regulation|bank run|regional bank|stress test')
  AND h.YEAR BETWEEN b.lo AND b.hi
