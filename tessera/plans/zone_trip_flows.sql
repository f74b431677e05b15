-- Trips between the smallest zones that hold their ends, each trip as it was last delivered.
WITH latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingest_ts DESC NULLS LAST, vendor DESC NULLS LAST,
               pickup_time DESC NULLS LAST, dropoff_time DESC NULLS LAST, passengers DESC NULLS LAST,
               distance DESC NULLS LAST, fare DESC NULLS LAST, pickup DESC NULLS LAST, dropoff DESC NULLS LAST) AS rn FROM trips) WHERE rn = 1
), trip_text AS (
    SELECT trip_id, string_split(replace(replace(pickup, '(', ''), ')', ''), ',') AS a, string_split(replace(replace(dropoff, '(', ''), ')', ''), ',') AS b,
           CASE WHEN regexp_full_match(trim(pickup_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(pickup_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y-%m-%d %H:%M:%S') END AS left_at,
           CASE WHEN regexp_full_match(trim(dropoff_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(dropoff_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '%Y-%m-%d %H:%M:%S') END AS came_at
    FROM latest
), ends AS (
    SELECT trip_id, left_at, came_at,
           CASE WHEN regexp_full_match(trim(a[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(a[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(a[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS x, CASE WHEN regexp_full_match(trim(a[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(a[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(a[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS y,
           CASE WHEN regexp_full_match(trim(b[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(b[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(b[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS to_x, CASE WHEN regexp_full_match(trim(b[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(b[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(b[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS to_y
    FROM trip_text WHERE len(a) = 2 AND len(b) = 2
), zones_text AS (
    SELECT *, string_split(rect, ',') AS rp FROM trip_zones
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
), homes AS (
    SELECT p.x, p.y, arg_min(z.zone_id, ((z.x_max - z.x_min) * (z.y_max - z.y_min), z.zone_id)) AS zone
    FROM (SELECT x, y FROM ends UNION SELECT to_x, to_y FROM ends) p
    JOIN zones z ON p.x BETWEEN z.x_min AND z.x_max AND p.y BETWEEN z.y_min AND z.y_max
    GROUP BY p.x, p.y
)
SELECT f.zone AS from_zone, t.zone AS to_zone, any_value(fn.name) AS from_name, any_value(tn.name) AS to_name, count(*) AS trips,
       avg((epoch_us(came_at) - epoch_us(left_at)) / 6e7) FILTER (WHERE came_at >= left_at) AS minutes
FROM ends e JOIN homes f ON e.x = f.x AND e.y = f.y JOIN homes t ON e.to_x = t.x AND e.to_y = t.y
LEFT JOIN zone_names fn ON fn.zone_id = f.zone LEFT JOIN zone_names tn ON tn.zone_id = t.zone
WHERE e.y IS NOT NULL AND e.to_y IS NOT NULL
GROUP BY f.zone, t.zone
