-- The three busiest trip zones of each pickup date (ties by zone_id).
WITH trip_text AS (
    SELECT *,
           trim(pickup_time, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS tt,
           string_split(replace(replace(pickup, '(', ''), ')', ''), ',') AS pp
    FROM trips
), trip_parts AS (
    SELECT *, CASE WHEN len(pp) = 2 THEN trim(pp[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS xs, CASE WHEN len(pp) = 2 THEN trim(pp[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS ys FROM trip_text
), trip_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(xs, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(xs AS DOUBLE)) THEN TRY_CAST(xs AS DOUBLE) END AS px,
           CASE WHEN regexp_full_match(ys, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(ys AS DOUBLE)) THEN TRY_CAST(ys AS DOUBLE) END AS py,
           CASE WHEN regexp_full_match(tt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S') END AS pts
    FROM trip_parts
), trip_valid AS (
    SELECT *,
           CASE WHEN px IS NOT NULL AND py IS NOT NULL THEN px END AS vx,
           CASE WHEN px IS NOT NULL AND py IS NOT NULL THEN py END AS vy
    FROM trip_parsed
), loaded_trips AS (
    SELECT trip_id, CAST(pts AS TIMESTAMP) AS pickup_ts, vx AS x, vy AS y, ingest_ts
    FROM trip_valid WHERE vx IS NOT NULL AND pts IS NOT NULL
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
), daily AS (
    SELECT z.zone_id, z.rect, CAST(t.pickup_ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS pickups
    FROM zones z JOIN loaded_trips t
      ON t.x BETWEEN z.x_min AND z.x_max AND t.y BETWEEN z.y_min AND z.y_max
    GROUP BY z.zone_id, z.rect, CAST(t.pickup_ts AS DATE)
), ranked AS (
    SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY pickups DESC, zone_id) AS INTEGER) AS rank,
           zone_id, rect, pickups
    FROM daily
)
SELECT day, rank, zone_id, rect, pickups FROM ranked WHERE rank <= 3
