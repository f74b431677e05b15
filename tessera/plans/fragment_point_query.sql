-- Ratings equal to 4.5, once per layout, labelled by fragment name.
WITH rr AS (
    SELECT userid, movieid, rating,
           (row_number() OVER (ORDER BY userid NULLS LAST, movieid NULLS LAST, rating NULLS LAST,
                                timestamp NULLS LAST) - 1) % 5 AS fragment
    FROM ratings
)
SELECT 'RangeRatingsPart4' AS fragment_name, userid, movieid, rating FROM ratings WHERE rating = 4.5
UNION ALL
SELECT 'RoundRobinRatingsPart' || fragment, userid, movieid, rating FROM rr WHERE rating = 4.5
