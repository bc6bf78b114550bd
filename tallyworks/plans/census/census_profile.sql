WITH cleaned AS (
    SELECT * EXCLUDE (record_id) REPLACE (replace(native_country, '-', ' ') AS native_country) FROM census
),
cells AS (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM cleaned) ON COLUMNS(*) INTO NAME column_name VALUE item),
counts AS (SELECT column_name, item, count(*) AS n FROM cells GROUP BY ALL),
numeric_columns AS (
    SELECT unnest(['age', 'fnlwgt', 'education_num', 'capital_gain', 'capital_loss', 'hours_per_week']) AS column_name
),
numbers AS (SELECT column_name, TRY_CAST(item AS DOUBLE) AS x FROM numeric_columns LEFT JOIN cells USING (column_name))
SELECT 'shape' AS section, CAST(NULL AS VARCHAR) AS column_name, 'rows' AS item, CAST(count(*) AS DOUBLE) AS value
FROM census
UNION ALL SELECT 'shape', NULL, 'columns', 15
UNION ALL SELECT 'value_counts', * FROM counts WHERE column_name IN ('workclass', 'occupation', 'native_country')
UNION ALL SELECT 'median', column_name, NULL, median(x) FROM numbers GROUP BY column_name
UNION ALL SELECT 'mean', column_name, NULL, avg(x) FROM numbers GROUP BY column_name
UNION ALL SELECT 'mode', * FROM counts QUALIFY n = max(n) OVER (PARTITION BY column_name)
