WITH records AS (
    SELECT record_id, income, CAST(age AS VARCHAR) AS age, education, sex,
           CASE sign(hours_per_week - 40) WHEN -1 THEN '<40' WHEN 0 THEN '40' WHEN 1 THEN '>40' END AS hours_segment
    FROM census
),
cells AS (
    SELECT * FROM records UNPIVOT INCLUDE NULLS (value FOR feature IN (age, education, sex, hours_segment))
),
labelled AS (SELECT *, CAST((record_id % 5 + 5) % 5 AS INTEGER) AS fold FROM cells WHERE income IS NOT NULL),
training AS (SELECT labelled.* REPLACE (t.i AS fold) FROM labelled JOIN range(5) AS t(i) ON t.i <> fold),
classes AS (
    SELECT fold, income AS class, count(*) AS size, count(*) / sum(count(*)) OVER (PARTITION BY fold) AS share
    FROM training WHERE feature = 'age' GROUP BY fold, income
),
seen AS (SELECT fold, feature, value, income AS class, count(*) AS n FROM training GROUP BY ALL),
scores AS (
    SELECT record_id, labelled.fold, income, class, share * product(coalesce(n, 0) / size) AS score
    FROM labelled LEFT JOIN classes USING (fold) LEFT JOIN seen USING (fold, feature, value, class)
    GROUP BY record_id, labelled.fold, income, class, share
),
compared AS (SELECT *, max(score) OVER (PARTITION BY record_id) AS best FROM scores),
predictions AS (
    SELECT fold, income, min(class) FILTER (score > 0 AND best - score <= 1e-12 * best) AS predicted
    FROM compared GROUP BY record_id, fold, income
)
SELECT fold, income, predicted, count(*) AS n FROM predictions GROUP BY ALL
