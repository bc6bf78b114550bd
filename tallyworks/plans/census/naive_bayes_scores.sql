WITH records AS (
    SELECT record_id, income, CAST(age AS VARCHAR) AS age, education, sex,
           CASE sign(hours_per_week - 40) WHEN -1 THEN '<40' WHEN 0 THEN '40' WHEN 1 THEN '>40' END AS hours_segment
    FROM census
),
cells AS (
    SELECT * FROM records UNPIVOT INCLUDE NULLS (value FOR feature IN (age, education, sex, hours_segment))
),
classes AS (SELECT income AS scored_income, count(*) AS size FROM census WHERE income IS NOT NULL GROUP BY income),
seen AS (SELECT feature, value, income AS scored_income, count(*) AS n FROM cells GROUP BY ALL),
asked AS (SELECT * FROM cells, classes)
SELECT record_id, scored_income, size / (SELECT count(*) FROM census) * product(coalesce(n, 0) / size) AS score
FROM asked LEFT JOIN seen USING (feature, value, scored_income)
GROUP BY record_id, scored_income, size
