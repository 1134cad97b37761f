SELECT event_id, name, city, category, event_date, base_price, capacity, is_active, description, created_at
FROM show_catalog
WHERE is_active = '1'
  AND regexp_replace(coalesce(name, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(coalesce(city, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(coalesce(category, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_replace(coalesce(event_date, ''), '^\s+|\s+$', '', 'g') <> ''
  AND regexp_matches(regexp_replace(coalesce(base_price, ''), '^\s+|\s+$', '', 'g'),
                     '(?i)^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)$')
