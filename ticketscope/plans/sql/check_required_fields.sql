SELECT 'student_id' AS field, count(*) FILTER (WHERE regexp_replace(coalesce(student_id, ''), '^\s+|\s+$', '', 'g') = '') AS missing, count(*) AS lines FROM click_log
UNION ALL SELECT 'timestamp', count(*) FILTER (WHERE regexp_replace(coalesce("timestamp", ''), '^\s+|\s+$', '', 'g') = ''), count(*) FROM click_log
UNION ALL SELECT 'dt', count(*) FILTER (WHERE regexp_replace(coalesce(dt, ''), '^\s+|\s+$', '', 'g') = ''), count(*) FROM click_log
UNION ALL SELECT 'session_id', count(*) FILTER (WHERE regexp_replace(coalesce(session_id, ''), '^\s+|\s+$', '', 'g') = ''), count(*) FROM click_log
UNION ALL SELECT 'event_type', count(*) FILTER (WHERE regexp_replace(coalesce(event_type, ''), '^\s+|\s+$', '', 'g') = ''), count(*) FROM click_log
UNION ALL SELECT 'source', count(*) FILTER (WHERE regexp_replace(coalesce(source, ''), '^\s+|\s+$', '', 'g') = ''), count(*) FROM click_log
