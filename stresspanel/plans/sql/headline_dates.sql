-- Latest delivery per headline with its publication instant parsed as UTC.
WITH latest AS (
  SELECT headline_id, arg_max(date, ingested_at) AS date, arg_max(title, ingested_at) AS title,
         arg_max(stock, ingested_at) AS stock
  FROM headlines GROUP BY headline_id
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(date, ''), '(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}:\d{2})?(Z|[+-]\d{2}:\d{2})?')
      THEN try_strptime(
        substr(date, 1, 10) || ' ' ||
        coalesce(nullif(regexp_extract(date, '^\d{4}-\d{2}-\d{2}[ T](\d{2}:\d{2}:\d{2})', 1), ''), '00:00:00') || ' ' ||
        CASE WHEN regexp_extract(date, '([+-]\d{2}:\d{2}|Z)$', 1) IN ('', 'Z') THEN '+00:00'
             ELSE regexp_extract(date, '([+-]\d{2}:\d{2})$', 1) END,
        '%Y-%m-%d %H:%M:%S %z') END AS published_tz
  FROM latest
)
SELECT headline_id, title, stock, published_tz,
       CAST(extract(year FROM timezone('UTC', published_tz)) AS INTEGER) AS YEAR
FROM parsed
