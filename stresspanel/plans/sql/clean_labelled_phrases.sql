-- Cleaned training corpus.
SELECT phrase_id,
       lower(NULLIF(regexp_replace(label, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '')) AS label,
       text
FROM labelled_phrases
WHERE NULLIF(regexp_replace(label, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g'), '') IS NOT NULL
  AND text IS NOT NULL
