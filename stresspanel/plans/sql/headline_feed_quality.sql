-- Daily quality report of the headline feed by UTC arrival date.
WITH r AS (
  SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS ingest_day,
         ingested_at > min(ingested_at) OVER (PARTITION BY headline_id) AS redelivery,
         CASE WHEN regexp_full_match(coalesce(date, ''), '(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}:\d{2})?(Z|[+-]\d{2}:\d{2})?')
           THEN try_strptime(
             substr(date, 1, 10) || ' ' ||
             coalesce(nullif(regexp_extract(date, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || ' ' ||
             CASE WHEN regexp_extract(date, '([+-]\d{2}:\d{2}|Z)$', 1) IN ('', 'Z') THEN '+00:00'
                  ELSE regexp_extract(date, '([+-]\d{2}:\d{2})$', 1) END,
             '%Y-%m-%d %H:%M:%S %z') END AS pub
  FROM headlines
),
copies AS (
  SELECT ingest_day, sum(n - 1) AS exact_copies
  FROM (SELECT ingest_day, count(*) AS n FROM r GROUP BY ingest_day, headline_id, title, date, stock, ingested_at)
  GROUP BY ingest_day
)
SELECT r.ingest_day, count(*) AS rows, count(DISTINCT headline_id) AS ids, sum(redelivery::BIGINT) AS redeliveries,
       any_value(c.exact_copies) AS exact_copies,
       sum((title IS NULL OR regexp_replace(title, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') = '')::BIGINT) AS null_or_empty_title,
       sum((pub IS NULL)::BIGINT) AS bad_date,
       sum((pub IS NOT NULL AND ingested_at > pub + INTERVAL 3 DAY)::BIGINT) AS late
FROM r JOIN copies c USING (ingest_day)
GROUP BY r.ingest_day
