-- Pickups per occupied cell of the default grid.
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
), binned AS (
    SELECT CAST(floor(x / CAST(0.01 AS DOUBLE)) AS INTEGER) AS x,
           CAST(floor(y / CAST(0.01 AS DOUBLE)) AS INTEGER) AS y,
           CAST(dayofmonth(pickup_ts) AS INTEGER) AS z
    FROM loaded_trips
), counts AS (
    SELECT x, y, z, CAST(count(*) AS BIGINT) AS c FROM binned
    WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31
    GROUP BY x, y, z
)
SELECT x, y, z, c FROM counts
