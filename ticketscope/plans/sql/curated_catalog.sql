-- Curated catalog (shared fragment): valid rows, one per event_id.
SELECT event_id, name, city, category, event_date, base_price, capacity, is_active, description, created_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY name NULLS FIRST, city NULLS FIRST, category NULLS FIRST, event_date NULLS FIRST,
             base_price NULLS FIRST, capacity NULLS FIRST, is_active NULLS FIRST,
             description NULLS FIRST, created_at NULLS FIRST) AS pick
  FROM valid_catalog
) AS ranked
WHERE pick = 1
