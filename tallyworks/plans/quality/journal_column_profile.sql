WITH cells AS (
    UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM journal_entries) ON COLUMNS(*) INTO NAME column_name VALUE item
),
counts AS (
    SELECT column_name, count(*) AS n, max(count(*)) OVER (PARTITION BY column_name) AS peak
    FROM cells GROUP BY column_name, item
),
names AS (SELECT column_name, (SELECT count(*) FROM journal_entries) AS row_count FROM (DESCRIBE journal_entries))
SELECT column_name, row_count, CAST(row_count - coalesce(sum(n), 0) AS BIGINT) AS null_count,
       count(n) AS distinct_count, coalesce(max(n), 0) AS mode_frequency, count(*) FILTER (n = peak) AS mode_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name, row_count
