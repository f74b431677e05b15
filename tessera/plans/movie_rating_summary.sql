-- Per catalogued movie: count, mean, extremes and time span of its ratings in [0, 5].
SELECT r.movieid, m.title, m.genre, CAST(count(*) AS BIGINT) AS ratings, avg(r.rating) AS mean_rating,
       min(r.rating) AS min_rating, max(r.rating) AS max_rating,
       min(r.timestamp) AS first_rated, max(r.timestamp) AS last_rated
FROM ratings r JOIN movies m ON r.movieid = m.movieid
WHERE r.rating BETWEEN 0 AND 5
GROUP BY r.movieid, m.title, m.genre
