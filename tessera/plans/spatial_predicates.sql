-- Containment in the query rectangle and nearness to the query centre, for every point row.
WITH point_text AS (
    SELECT *, string_split(location, ',') AS lp FROM area_points
), point_parsed AS (
    SELECT point_id, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS px, CASE WHEN regexp_full_match(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(lp) = 2 THEN trim(lp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS py FROM point_text
)
SELECT point_id,
       coalesce(px IS NOT NULL AND py IS NOT NULL AND px BETWEEN -93.63173 AND -93.359203
                AND py BETWEEN 33.0183 AND 33.219456, false) AS contains,
       coalesce(px IS NOT NULL AND py IS NOT NULL
                AND sqrt((px - CAST(-88.331492 AS DOUBLE)) * (px - CAST(-88.331492 AS DOUBLE))
                       + (py - CAST(32.324142 AS DOUBLE)) * (py - CAST(32.324142 AS DOUBLE))) < 1, false) AS within
FROM point_parsed
