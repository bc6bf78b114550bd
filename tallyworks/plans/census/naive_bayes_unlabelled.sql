WITH RECURSIVE records AS (
    SELECT record_id, income, CAST(age AS VARCHAR) AS age, education, sex,
           CASE sign(hours_per_week - 40) WHEN -1 THEN '<40' WHEN 0 THEN '40' WHEN 1 THEN '>40' END AS hours_segment
    FROM census
),
cells AS (
    SELECT * FROM records UNPIVOT INCLUDE NULLS (value FOR feature IN (age, education, sex, hours_segment))
),
classes AS (SELECT DISTINCT income AS class FROM census WHERE income IS NOT NULL),
vocabulary AS (SELECT feature, count(DISTINCT value) AS distinct_values FROM cells GROUP BY feature),
weighted AS (
    SELECT 0 AS iteration, record_id, income, class, feature, value, distinct_values,
           CAST(if(income = class, 1, 0) AS DOUBLE) AS weight
    FROM cells JOIN vocabulary USING (feature), classes
    UNION ALL
    SELECT iteration + 1, record_id, income, class, feature, value, distinct_values,
           if(income IS NULL, score / sum(score) OVER (PARTITION BY record_id, feature), weight)
    FROM (
        SELECT *, share * product(likelihood) OVER (PARTITION BY record_id, class) AS score
        FROM (
            SELECT *,
                   sum(weight) OVER (PARTITION BY class) / sum(weight) OVER () AS share,
                   if(value IS NULL, 1,
                      (sum(weight) OVER (PARTITION BY class, feature, value) + 1)
                      / (sum(if(value IS NULL, 0, weight)) OVER (PARTITION BY class, feature) + distinct_values)
                   ) AS likelihood
            FROM weighted
            WHERE iteration < 5
        )
    )
)
SELECT record_id, class AS income, weight AS probability
FROM weighted
WHERE iteration = 5 AND feature = 'age' AND weighted.income IS NULL
