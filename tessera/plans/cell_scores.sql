-- Getis-Ord Gi* score of every grid cell, empty cells included.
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
), grid AS (
    SELECT CAST(gx AS INTEGER) AS x, CAST(gy AS INTEGER) AS y, CAST(gz AS INTEGER) AS z
    FROM range(-7450, -7369) tx(gx), range(4050, 4091) ty(gy), range(1, 32) tz(gz)
), moments AS (
    SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS total,
           coalesce(sum(CAST(c AS DOUBLE) * c), 0) AS sq
    FROM counts
), stats AS (
    SELECT total / CAST(102951 AS DOUBLE) AS mean,
           sqrt(sq / CAST(102951 AS DOUBLE) - (total / CAST(102951 AS DOUBLE)) * (total / CAST(102951 AS DOUBLE))) AS dev
    FROM moments
), sums AS (
    SELECT g.x, g.y, g.z, CAST(sum(k.c) AS BIGINT) AS s
    FROM grid g JOIN counts k
      ON abs(g.x - k.x) <= 1 AND abs(g.y - k.y) <= 1 AND abs(g.z - k.z) <= 1
    GROUP BY g.x, g.y, g.z
), scored AS (
    SELECT g.x, g.y, g.z,
           CAST(coalesce(k.c, 0) AS BIGINT) AS c,
           CAST(coalesce(s.s, 0) AS BIGINT) AS s,
           CAST((least(g.x + 1, -7370) - greatest(g.x - 1, -7450) + 1)
              * (least(g.y + 1, 4090) - greatest(g.y - 1, 4050) + 1)
              * (least(g.z + 1, 31) - greatest(g.z - 1, 1) + 1) AS INTEGER) AS w
    FROM grid g
    LEFT JOIN counts k ON g.x = k.x AND g.y = k.y AND g.z = k.z
    LEFT JOIN sums s ON g.x = s.x AND g.y = s.y AND g.z = s.z
), final AS (
    SELECT x, y, z, c, s, w,
           stats.dev * sqrt((CAST(102951 AS DOUBLE) * w - CAST(w AS DOUBLE) * w) / CAST(102950 AS DOUBLE)) AS denom,
           CAST(s AS DOUBLE) - stats.mean * w AS num
    FROM scored, stats
), cell_scores AS (
    SELECT x, y, z, c, s, w,
           CASE WHEN denom > 0 AND NOT isnan(denom) THEN num / denom END AS score
    FROM final
)
SELECT x, y, z, c, s, w, score FROM cell_scores
