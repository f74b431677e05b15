-- The original ranking: a cubic candidate grid (the x extent on every axis), events never
-- restricted to the grid, impossible dates rolled over, n and the moments over the declared 81 x 41 x 31 grid.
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
           CASE WHEN regexp_matches(tt, '^[0-9]{1,4}(-[0-9]{1,4}){2} +[0-9]{1,4}(:[0-9]{1,4}){2}') THEN
               [CAST(f AS INTEGER) FOR f IN regexp_split_to_array(regexp_extract(tt, '^[0-9]{1,4}(-[0-9]{1,4}){2} +[0-9]{1,4}(:[0-9]{1,4}){2}'), '[-: ]+')] END AS tf,
           CAST(make_date(tf[1], 1, 1) AS TIMESTAMP) + to_months(tf[2] - 1) + to_days(tf[3] - 1)
               + to_hours(CASE WHEN tf[4] = 12 THEN 0 ELSE tf[4] END) + to_minutes(tf[5]) + to_seconds(tf[6]) AS pts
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
    SELECT x, y, z, count(*) AS c FROM binned GROUP BY x, y, z
), stats AS (
    SELECT sum(c) / CAST(102951 AS DOUBLE) AS mean,
           sqrt(sum(CAST(c AS DOUBLE) * c) / CAST(102951 AS DOUBLE)
                - (sum(c) / CAST(102951 AS DOUBLE)) * (sum(c) / CAST(102951 AS DOUBLE))) AS dev
    FROM counts
), offsets AS (
    SELECT dx, dy, dz FROM range(-1, 2) a(dx), range(-1, 2) b(dy), range(-1, 2) c(dz)
), sums AS (
    SELECT k.x + o.dx AS x, k.y + o.dy AS y, k.z + o.dz AS z, sum(k.c) AS s
    FROM counts k, offsets o
    WHERE k.x + o.dx BETWEEN -7450 AND -7370 AND k.y + o.dy BETWEEN 4050 AND 4130 AND k.z + o.dz BETWEEN 1 AND 81
    GROUP BY 1, 2, 3
), cube AS (
    SELECT CAST(gx AS INTEGER) AS x, CAST(gy AS INTEGER) AS y, CAST(gz AS INTEGER) AS z
    FROM range(-7450, -7369) tx(gx), range(4050, 4131) ty(gy), range(1, 82) tz(gz)
), weighted AS (
    SELECT c.x, c.y, c.z, CAST(coalesce(s.s, 0) AS DOUBLE) AS s,
           [27, 18, 12, 8][1 + (CASE WHEN c.x IN (-7450, -7370) THEN 1 ELSE 0 END)
                             + (CASE WHEN c.y IN (4050, 4090) THEN 1 ELSE 0 END)
                             + (CASE WHEN c.z IN (1, 31) THEN 1 ELSE 0 END)] AS w
    FROM cube c LEFT JOIN sums s ON c.x = s.x AND c.y = s.y AND c.z = s.z
), final AS (
    SELECT x, y, z, s - stats.mean * w AS num,
           stats.dev * sqrt((CAST(102951 AS DOUBLE) * w - CAST(w AS DOUBLE) * w) / CAST(102950 AS DOUBLE)) AS denom
    FROM weighted, stats
), cell_scores AS (
    SELECT x, y, z, CASE WHEN denom > 0 AND NOT isnan(denom) THEN num / denom END AS score FROM final
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC NULLS LAST, x, y, z) AS INTEGER) AS rank,
       x, y, z, score
FROM cell_scores
ORDER BY round(score, 6) DESC NULLS LAST, x, y, z
LIMIT 50
