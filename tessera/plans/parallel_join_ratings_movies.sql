-- Ratings joined with their movie.
SELECT r.userid, r.movieid, r.rating, r.timestamp, m.movieid AS movieid1, m.title, m.genre
FROM ratings r JOIN movies m ON r.movieid = m.movieid
