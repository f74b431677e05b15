-- Every fragment of both layouts with bounds and size.
WITH frags AS (SELECT CAST(i AS INTEGER) AS fragment FROM range(0, 5) t(i)),
rng AS (
    SELECT CASE WHEN rating <= 1 THEN 0 WHEN rating <= 2 THEN 1 WHEN rating <= 3 THEN 2
                WHEN rating <= 4 THEN 3 ELSE 4 END AS fragment, count(*) AS n
    FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY 1
), rr AS (
    SELECT (row_number() OVER (ORDER BY userid NULLS LAST, movieid NULLS LAST, rating NULLS LAST,
                                timestamp NULLS LAST) - 1) % 5 AS fragment
    FROM ratings
), rrn AS (SELECT fragment, count(*) AS n FROM rr GROUP BY 1)
SELECT 'range' AS layout, f.fragment, CAST(f.fragment AS DOUBLE) AS lo, CAST(f.fragment + 1 AS DOUBLE) AS hi,
       CAST(coalesce(r.n, 0) AS BIGINT) AS rows
FROM frags f LEFT JOIN rng r ON f.fragment = r.fragment
UNION ALL
SELECT 'round_robin', f.fragment, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(coalesce(q.n, 0) AS BIGINT)
FROM frags f LEFT JOIN rrn q ON f.fragment = q.fragment
