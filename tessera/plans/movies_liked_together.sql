-- The ten movies most often liked by the users who like a movie.
WITH liked AS (
    SELECT DISTINCT userid, movieid FROM ratings WHERE rating BETWEEN 4 AND 5 AND movieid IN (SELECT movieid FROM movies)
), fans AS (
    SELECT movieid, count(*) AS fans FROM liked GROUP BY movieid
), pairs AS (
    SELECT a.movieid, b.movieid AS other_movieid, count(*) AS "both"
    FROM liked a JOIN liked b ON a.userid = b.userid AND a.movieid <> b.movieid GROUP BY a.movieid, b.movieid
), alike AS (
    SELECT p.*, "both" / sqrt(CAST(f.fans AS DOUBLE) * g.fans) AS similarity
    FROM pairs p JOIN fans f ON f.movieid = p.movieid JOIN fans g ON g.movieid = p.other_movieid
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY round(similarity, 6) DESC, other_movieid) AS rank FROM alike
)
SELECT r.movieid, CAST(rank AS INTEGER) AS rank, other_movieid, title AS other_title, "both", similarity
FROM ranked r JOIN movies m ON m.movieid = other_movieid WHERE rank <= 10
