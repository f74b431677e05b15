-- Every ordered pair of points closer than 0.01, with the distance.
WITH point_text AS (
    SELECT *, string_split(location, ',') AS lp FROM area_points
), point_parsed AS (
    SELECT point_id, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS px, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS py FROM point_text
), points AS (
    SELECT point_id, px AS x, py AS y FROM point_parsed WHERE px IS NOT NULL AND py IS NOT NULL
), pairs AS (
    SELECT a.point_id AS point_a, b.point_id AS point_b,
           sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
    FROM points a JOIN points b ON abs(a.x - b.x) < 0.01 AND abs(a.y - b.y) < 0.01
)
SELECT point_a, point_b, distance FROM pairs WHERE distance < CAST(0.01 AS DOUBLE)
