SELECT p.event_id, p.name, p.event_date, p.base_price, p.capacity
FROM publishable_catalog AS p
WHERE NOT coalesce((
  CASE WHEN regexp_matches(trim(nullif(p.event_id, '')), '^[+-]?[0-9]+(\.[0-9]*)?$')
       THEN TRY_CAST(regexp_extract(trim(nullif(p.event_id, '')), '^([+-]?[0-9]+)', 1) AS INTEGER) END IS NOT NULL
  AND trim(coalesce(nullif(p.name, ''), '')) <> ''
  AND trim(coalesce(nullif(p.city, ''), '')) <> ''
  AND trim(coalesce(nullif(p.category, ''), '')) <> ''
  AND CASE WHEN regexp_matches(trim(nullif(p.event_date, '')), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$')
        THEN TRY_CAST(printf('%s-%02d-%02d',
               regexp_extract(trim(p.event_date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1),
               TRY_CAST(regexp_extract(trim(p.event_date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INTEGER),
               TRY_CAST(regexp_extract(trim(p.event_date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INTEGER)) AS DATE)
      END IS NOT NULL
  AND coalesce(CASE WHEN regexp_matches(trim(nullif(p.base_price, '')), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             OR regexp_matches(trim(nullif(p.base_price, '')), '(?i)^[+-]?(nan|inf|infinity)$')
        THEN TRY_CAST(trim(p.base_price) AS DOUBLE) END BETWEEN 5 AND 500
      AND NOT isnan(TRY_CAST(trim(p.base_price) AS DOUBLE)), false)
  AND coalesce(CASE WHEN regexp_matches(trim(nullif(p.capacity, '')), '^[+-]?[0-9]+(\.[0-9]*)?$')
        THEN TRY_CAST(regexp_extract(trim(nullif(p.capacity, '')), '^([+-]?[0-9]+)', 1) AS INTEGER) END BETWEEN 50 AND 100000, false)
), false)
