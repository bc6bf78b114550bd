WITH shares AS (
    SELECT age, CAST(count(*) / sum(count(*)) OVER (PARTITION BY income) AS DOUBLE) AS p
    FROM census WHERE income IS NOT NULL GROUP BY income, age
),
likelihoods AS (SELECT p FROM shares WHERE age IS NOT NULL),
extent AS (
    SELECT min(p) - if(min(p) = max(p), 0.5, 0) AS low, if(min(p) = max(p), 1, max(p) - min(p)) AS width
    FROM likelihoods HAVING count(*) > 0
),
edges AS (
    SELECT CAST(i + 1 AS INTEGER) AS bin, low + width * i / 10 AS lower_edge, low + width * (i + 1) / 10 AS upper_edge
    FROM extent, range(10) AS t(i)
)
SELECT bin, lower_edge, upper_edge, count(p) AS n
FROM edges LEFT JOIN likelihoods ON p > lower_edge - 1e-12 AND (p <= upper_edge - 1e-12 OR bin = 10)
GROUP BY ALL
