-- Unigram and bigram counts per cleaned phrase, from the clean_labelled_phrases view.
-- {stop_words} is replaced by the stop-word list as a SQL list literal.
WITH toks AS (
  SELECT phrase_id,
         list_filter(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}'), lambda t: NOT list_contains({stop_words}, t)) AS k
  FROM clean_labelled_phrases
),
terms AS (
  SELECT phrase_id, unnest(k || list_transform(range(1, len(k)), lambda i: k[i] || ' ' || k[i + 1])) AS term FROM toks
)
SELECT phrase_id, term, count(*) AS tf FROM terms GROUP BY ALL
