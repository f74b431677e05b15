-- Ratings dealt in turn into 5 fragments, in order of all four columns (NULLs last).
SELECT userid, movieid, rating, timestamp,
       CAST((row_number() OVER (ORDER BY userid NULLS LAST, movieid NULLS LAST, rating NULLS LAST,
                                          timestamp NULLS LAST) - 1) % 5 AS INTEGER) AS fragment
FROM ratings
