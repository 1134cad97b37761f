SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS BIGINT) AS "rows" WHERE false
