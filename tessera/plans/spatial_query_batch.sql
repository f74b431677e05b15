-- The default launch: range, range join, distance and distance join counts, in order.
WITH point_text AS (
    SELECT *, string_split(location, ',') AS lp FROM area_points
), point_parsed AS (
    SELECT point_id, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS px, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS py FROM point_text
), points AS (
    SELECT point_id, px AS x, py AS y FROM point_parsed WHERE px IS NOT NULL AND py IS NOT NULL
), zones_text AS (
    SELECT *, string_split(rect, ',') AS rp FROM postal_zones
), zones_parsed AS (
    SELECT zone_id, rect,
           CASE WHEN regexp_full_match(CASE WHEN len(rp) = 4 THEN trim(rp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(rp) = 4 THEN trim(rp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(rp) = 4 THEN trim(rp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS a1, CASE WHEN regexp_full_match(CASE WHEN len(rp) = 4 THEN trim(rp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(rp) = 4 THEN trim(rp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(rp) = 4 THEN trim(rp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS b1,
           CASE WHEN regexp_full_match(CASE WHEN len(rp) = 4 THEN trim(rp[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(rp) = 4 THEN trim(rp[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(rp) = 4 THEN trim(rp[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS a2, CASE WHEN regexp_full_match(CASE WHEN len(rp) = 4 THEN trim(rp[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(rp) = 4 THEN trim(rp[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(rp) = 4 THEN trim(rp[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS b2
    FROM zones_text
), zones AS (
    SELECT zone_id, rect, least(a1, a2) AS x_min, least(b1, b2) AS y_min,
           greatest(a1, a2) AS x_max, greatest(b1, b2) AS y_max
    FROM zones_parsed
    WHERE a1 IS NOT NULL AND b1 IS NOT NULL AND a2 IS NOT NULL AND b2 IS NOT NULL
)
SELECT CAST(0 AS INTEGER) AS idx, 'rangequery' AS query, CAST(count(*) AS BIGINT) AS count FROM points
WHERE x BETWEEN -93.63173 AND -93.359203 AND y BETWEEN 33.0183 AND 33.219456
UNION ALL
SELECT CAST(1 AS INTEGER), 'rangejoinquery', CAST(count(*) AS BIGINT)
FROM zones z JOIN points p ON p.x BETWEEN z.x_min AND z.x_max AND p.y BETWEEN z.y_min AND z.y_max
UNION ALL
SELECT CAST(2 AS INTEGER), 'distancequery', CAST(count(*) AS BIGINT) FROM points
WHERE sqrt((x - CAST(-88.331492 AS DOUBLE)) * (x - CAST(-88.331492 AS DOUBLE))
         + (y - CAST(32.324142 AS DOUBLE)) * (y - CAST(32.324142 AS DOUBLE))) < 1
UNION ALL
SELECT CAST(3 AS INTEGER), 'distancejoinquery', CAST(count(*) AS BIGINT)
FROM points a JOIN points b ON sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) < CAST(0.1 AS DOUBLE)
