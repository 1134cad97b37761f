-- Valid catalog rows before one row per key is kept (shared fragment).
SELECT * FROM (
    SELECT
      CASE WHEN regexp_matches(trim(event_id), '^[+-]?[0-9]+(\.[0-9]*)?$')
        THEN TRY_CAST(regexp_extract(trim(event_id), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS event_id,
      name, city, category,
      CASE WHEN regexp_matches(trim(event_date), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ].*)?$')
        THEN TRY_CAST(printf('%s-%02d-%02d',
               regexp_extract(trim(event_date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1),
               TRY_CAST(regexp_extract(trim(event_date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) AS INTEGER),
               TRY_CAST(regexp_extract(trim(event_date), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3) AS INTEGER)) AS DATE)
      END AS event_date,
      CASE WHEN regexp_matches(trim(base_price), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
             OR regexp_matches(trim(base_price), '(?i)^[+-]?(nan|inf|infinity)$')
        THEN TRY_CAST(trim(base_price) AS DOUBLE) END AS base_price,
      CASE WHEN regexp_matches(trim(capacity), '^[+-]?[0-9]+(\.[0-9]*)?$')
        THEN TRY_CAST(regexp_extract(trim(capacity), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS capacity,
      CASE WHEN regexp_matches(trim(is_active), '^[+-]?[0-9]+(\.[0-9]*)?$')
        THEN TRY_CAST(regexp_extract(trim(is_active), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS is_active,
      description, created_at
    FROM (
      SELECT nullif(event_id, '') AS event_id, nullif(name, '') AS name, nullif(city, '') AS city,
             nullif(category, '') AS category, nullif(event_date, '') AS event_date,
             nullif(base_price, '') AS base_price, nullif(capacity, '') AS capacity,
             nullif(is_active, '') AS is_active, nullif(description, '') AS description,
             nullif(created_at, '') AS created_at
      FROM show_catalog
    ) AS raw
) AS typed
WHERE event_id IS NOT NULL
    AND name IS NOT NULL AND trim(name) <> ''
    AND city IS NOT NULL AND trim(city) <> ''
    AND category IS NOT NULL AND trim(category) <> ''
    AND event_date IS NOT NULL
    AND base_price BETWEEN 5 AND 500 AND NOT isnan(base_price)
    AND capacity BETWEEN 50 AND 100000
