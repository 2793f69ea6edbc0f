-- Boundary counts and validity per region.
WITH r AS (
  SELECT regexp_replace(NAME, '^[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+|[\t\n\x0b\f\r\x1c-\x1f\x{85}\pZ]+$', '', 'g') AS clean, NAME,
         geometry, flatten(geometry) AS rings
  FROM regions
)
SELECT clean AS NAME, clean <> NAME AS trimmed,
       CAST(len(geometry) AS INTEGER) AS polygons,
       CAST(len(rings) AS INTEGER) AS rings,
       CAST(list_sum(list_transform(geometry, lambda p: greatest(len(p) - 1, 0))) AS INTEGER) AS holes,
       CAST(list_sum(list_transform(rings, lambda x: len(x))) AS BIGINT) AS vertices,
       list_bool_and(list_transform(rings, lambda x: x[1] = x[-1])) AS closed,
       list_bool_and(list_transform(rings, lambda x: x[1] = x[-1])) AND list_min(list_transform(rings, lambda x: len(x))) >= 4 AS valid
FROM r
