-- Model vocabulary with smoothed IDF, from the phrase_terms and clean_labelled_phrases views.
WITH stats AS (
  SELECT term, count(*) AS df, sum(tf) AS total FROM phrase_terms GROUP BY term HAVING count(*) >= 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total DESC, term) AS INTEGER) AS rank FROM stats
)
SELECT term, df, total, ln((1 + (SELECT count(*) FROM clean_labelled_phrases)) / (1 + df)) + 1 AS idf, rank
FROM ranked WHERE rank <= 50000
