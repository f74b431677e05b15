-- Each layout rebuilds ratings (range fragments with rejects, round-robin fragments).
SELECT 'range' AS source, userid, movieid, rating, timestamp FROM ratings
UNION ALL
SELECT 'round_robin', userid, movieid, rating, timestamp FROM ratings
