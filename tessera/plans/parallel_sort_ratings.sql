-- Ratings by rating (NULLs last), ties by userid, movieid, timestamp, with positions.
SELECT CAST(row_number() OVER (ORDER BY rating NULLS LAST, userid NULLS LAST, movieid NULLS LAST,
                                     timestamp NULLS LAST) - 1 AS BIGINT) AS position,
       userid, movieid, rating, timestamp
FROM ratings
