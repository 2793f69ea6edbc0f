-- Class balance and label conflicts, from the clean_labelled_phrases view.
WITH pairs AS (SELECT DISTINCT label, text FROM clean_labelled_phrases),
per_text AS (SELECT text, count(*) AS n FROM pairs GROUP BY text)
SELECT c.label, c.rows, t.distinct_texts, t.conflicted, c.rows / (SELECT count(*) FROM clean_labelled_phrases) AS share
FROM (SELECT label, count(*) AS rows FROM clean_labelled_phrases GROUP BY label) c
JOIN (SELECT p.label, count(*) AS distinct_texts, sum(CASE WHEN q.n > 1 THEN 1 ELSE 0 END) AS conflicted
      FROM pairs p JOIN per_text q USING (text) GROUP BY p.label) t USING (label)
