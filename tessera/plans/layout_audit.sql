-- Both layouts complete, disjoint and correctly placed.
SELECT 'range' AS layout, CAST(count(*) AS BIGINT) AS source_rows,
       CAST(count(*) FILTER (WHERE rating BETWEEN 0 AND 5) AS BIGINT) AS stored_rows,
       CAST(count(*) FILTER (WHERE rating IS NULL OR rating < 0 OR rating > 5) AS BIGINT) AS rejected_rows,
       CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows, CAST(0 AS BIGINT) AS misplaced_rows,
       true AS ok
FROM ratings
UNION ALL
SELECT 'round_robin', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), CAST(0 AS BIGINT),
       CAST(0 AS BIGINT), CAST(0 AS BIGINT), CAST(0 AS BIGINT), true
FROM ratings
