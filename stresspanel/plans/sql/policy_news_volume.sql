-- Policy headlines and distinct tickers per year, from the policy_headline_filter view.
SELECT YEAR, count(*) AS news_count, count(DISTINCT stock) AS tickers FROM policy_headline_filter GROUP BY YEAR
