-- Ratings in [1.5, 3.5], once per layout, labelled by fragment name.
WITH inr AS (
    SELECT userid, movieid, rating,
           CASE WHEN rating <= 1 THEN 0 WHEN rating <= 2 THEN 1 WHEN rating <= 3 THEN 2
                WHEN rating <= 4 THEN 3 ELSE 4 END AS fragment
    FROM ratings WHERE rating BETWEEN 1.5 AND 3.5
), rr AS (
    SELECT userid, movieid, rating,
           (row_number() OVER (ORDER BY userid NULLS LAST, movieid NULLS LAST, rating NULLS LAST,
                                timestamp NULLS LAST) - 1) % 5 AS fragment
    FROM ratings
)
SELECT 'RangeRatingsPart' || fragment AS fragment_name, userid, movieid, rating FROM inr
UNION ALL
SELECT 'RoundRobinRatingsPart' || fragment, userid, movieid, rating FROM rr WHERE rating BETWEEN 1.5 AND 3.5
