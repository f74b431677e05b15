-- Density-based clusters: chains of near core points, and the points beside them.
WITH RECURSIVE point_text AS (
    SELECT *, string_split(location, ',') AS lp FROM area_points
), point_parsed AS (
    SELECT point_id, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS px, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS py FROM point_text
), points AS (
    SELECT point_id, px AS x, py AS y FROM point_parsed WHERE px IS NOT NULL AND py IS NOT NULL
), near AS (
    SELECT a.point_id AS a, b.point_id AS b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM points a JOIN points b ON sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < CAST(0.1 AS DOUBLE)
), core AS (
    SELECT a AS id FROM near GROUP BY a HAVING count(*) >= greatest(5, (SELECT (count(*) + 999) // 1000 FROM points))
), core_links AS (
    SELECT a, b FROM near WHERE a IN (FROM core) AND b IN (FROM core)
), reached AS (
    SELECT id AS a, id AS b FROM core
    UNION
    SELECT r.a, l.b FROM reached r JOIN core_links l ON r.b = l.a
), clusters AS (
    SELECT a AS id, min(b) AS cluster FROM reached GROUP BY a
), beside AS (
    SELECT n.a AS id, arg_min(c.cluster, (n.distance, n.b)) AS cluster
    FROM near n JOIN clusters c ON n.b = c.id WHERE n.a NOT IN (FROM core) GROUP BY n.a
)
SELECT p.point_id, coalesce(c.cluster, b.cluster) AS cluster, c.id IS NOT NULL AS core
FROM points p LEFT JOIN clusters c ON c.id = p.point_id LEFT JOIN beside b ON b.id = p.point_id
