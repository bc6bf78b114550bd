WITH cells AS (
    SELECT 'age' AS column_name, 15 AS bins, 2 * CAST(age AS BIGINT) AS halves FROM census WHERE age IS NOT NULL
    UNION ALL
    SELECT 'education_num', 10, 2 * CAST(education_num AS BIGINT) FROM census WHERE education_num IS NOT NULL
),
extents AS (
    SELECT column_name, bins, min(halves) - if(min(halves) = max(halves), 1, 0) AS low,
           greatest(max(halves) - min(halves), 2) AS width
    FROM cells GROUP BY ALL
),
edges AS (SELECT *, CAST(unnest(generate_series(1, bins)) AS INTEGER) AS bin FROM extents)
SELECT e.column_name, bin, (low + width * (bin - 1) / e.bins) / 2 AS lower_edge,
       (low + width * bin / e.bins) / 2 AS upper_edge, count(halves) AS n
FROM edges e
LEFT JOIN cells c ON c.column_name = e.column_name AND (halves - low) * e.bins >= width * (bin - 1)
                 AND ((halves - low) * e.bins < width * bin OR bin = e.bins)
GROUP BY ALL
