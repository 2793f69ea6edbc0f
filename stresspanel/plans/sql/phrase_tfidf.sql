-- L2-normalised TF-IDF weights, from the phrase_terms and term_vocabulary views.
WITH raw AS (
  SELECT p.phrase_id, p.term, p.tf * v.idf AS w FROM phrase_terms p JOIN term_vocabulary v USING (term)
)
SELECT phrase_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY phrase_id)) AS weight FROM raw
