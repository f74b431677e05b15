-- Ratings in [0, 5] with their range fragment (N = 5, bounds 0, 1, 2, 3, 4, 5).
SELECT userid, movieid, rating, timestamp,
       CAST(CASE WHEN rating <= 1 THEN 0 WHEN rating <= 2 THEN 1 WHEN rating <= 3 THEN 2
                 WHEN rating <= 4 THEN 3 ELSE 4 END AS INTEGER) AS fragment
FROM ratings WHERE rating BETWEEN 0 AND 5
