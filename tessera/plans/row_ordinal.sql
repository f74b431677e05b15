-- Global ordinal of every ratings row in order of all four columns (NULLs last).
SELECT CAST(row_number() OVER (ORDER BY userid NULLS LAST, movieid NULLS LAST, rating NULLS LAST,
                                     timestamp NULLS LAST) - 1 AS BIGINT) AS ordinal,
       userid, movieid, rating, timestamp
FROM ratings
