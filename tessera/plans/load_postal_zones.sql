-- Postal rectangles with ordered corners.
WITH zones_text AS (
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
SELECT zone_id, rect, x_min, y_min, x_max, y_max FROM zones
