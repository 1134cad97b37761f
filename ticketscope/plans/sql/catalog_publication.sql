SELECT 'tn-0417' AS student_id, '2026-04-01T00:00:00+00:00' AS generated_at,
  coalesce(list(entry ORDER BY entry.event_id, entry.name, entry.city, entry.category, entry.event_date,
                entry.base_price, entry.description), []) AS events
FROM (
  SELECT {'event_id': TRY_CAST(regexp_replace(event_id, '^\s+|\s+$', '', 'g') AS INTEGER),
          'name': name, 'city': city, 'category': category, 'event_date': event_date,
          'base_price': TRY_CAST(regexp_replace(base_price, '^\s+|\s+$', '', 'g') AS DOUBLE),
          'description': coalesce(description, '')} AS entry
  FROM publishable_catalog
  WHERE regexp_matches(regexp_replace(event_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$')
    AND TRY_CAST(regexp_replace(event_id, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL
) AS e
