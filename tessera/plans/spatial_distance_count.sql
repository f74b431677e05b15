-- Points closer than 1 to the query centre.
WITH point_text AS (
    SELECT *, string_split(location, ',') AS lp FROM area_points
), point_parsed AS (
    SELECT point_id, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS px, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS py FROM point_text
), points AS (
    SELECT point_id, px AS x, py AS y FROM point_parsed WHERE px IS NOT NULL AND py IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS count FROM points
WHERE sqrt((x - CAST(-88.331492 AS DOUBLE)) * (x - CAST(-88.331492 AS DOUBLE))
         + (y - CAST(32.324142 AS DOUBLE)) * (y - CAST(32.324142 AS DOUBLE))) < 1
