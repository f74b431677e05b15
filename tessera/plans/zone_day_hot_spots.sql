-- Getis-Ord Gi* score of every trip zone and day over neighbouring zones and days.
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
), spots AS (
    SELECT z.*, CAST(DATE '2019-03-01' + CAST(d AS INTEGER) AS DATE) AS day FROM zones z, range(0, 61) t(d)
), daily AS (
    SELECT s.zone_id, s.day, count(t.x) AS pickups
    FROM spots s LEFT JOIN loaded_trips t
      ON CAST(t.pickup_ts AS DATE) = s.day AND t.x BETWEEN s.x_min AND s.x_max AND t.y BETWEEN s.y_min AND s.y_max
    GROUP BY s.zone_id, s.day
), near AS (
    SELECT a.zone_id, b.zone_id AS other
    FROM zones a JOIN zones b ON a.zone_id = b.zone_id OR (
        a.x_min <= b.x_max AND b.x_min <= a.x_max AND a.y_min <= b.y_max AND b.y_min <= a.y_max
        AND NOT (a.x_min <= b.x_min AND a.y_min <= b.y_min AND a.x_max >= b.x_max AND a.y_max >= b.y_max)
        AND NOT (b.x_min <= a.x_min AND b.y_min <= a.y_min AND b.x_max >= a.x_max AND b.y_max >= a.y_max))
), blocks AS (
    SELECT a.zone_id, a.day, any_value(a.pickups) AS pickups, CAST(sum(b.pickups) AS BIGINT) AS s, count(*) AS w
    FROM daily a JOIN near n ON a.zone_id = n.zone_id JOIN daily b ON b.zone_id = n.other AND abs(b.day - a.day) <= 1
    GROUP BY a.zone_id, a.day
), stats AS (
    SELECT CAST(count(*) AS DOUBLE) AS n, sum(pickups) / CAST(count(*) AS DOUBLE) AS mean,
           sqrt(sum(CAST(pickups AS DOUBLE) * pickups) / count(*) - (sum(pickups) / CAST(count(*) AS DOUBLE)) * (sum(pickups) / CAST(count(*) AS DOUBLE))) AS dev
    FROM daily
), final AS (
    SELECT zone_id, day, pickups, s, w, dev * sqrt((n * w - CAST(w AS DOUBLE) * w) / (n - 1)) AS denom, s - mean * w AS num FROM blocks, stats
), scored AS (
    SELECT zone_id, day, pickups, s, w, CASE WHEN denom > 0 AND NOT isnan(denom) THEN num / denom END AS score FROM final
)
SELECT zone_id, day, pickups, s, w, score, row_number() OVER (ORDER BY round(score, 6) DESC NULLS LAST, zone_id, day) AS rank FROM scored
