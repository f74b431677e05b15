-- The stored copy equals the relation.
SELECT userid, movieid, rating, timestamp FROM ratings
