-- Feed rows per batch by load outcome.
WITH feed_text AS (
    SELECT *, string_split(line, '::') AS f FROM rating_feed
), feed_typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(CASE WHEN len(f) = 4 THEN trim(f[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN len(f) = 4 THEN trim(f[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS BIGINT) END AS userid,
           CASE WHEN regexp_full_match(CASE WHEN len(f) = 4 THEN trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN len(f) = 4 THEN trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS BIGINT) END AS movieid,
           CASE WHEN regexp_full_match(CASE WHEN len(f) = 4 THEN trim(f[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(CASE WHEN len(f) = 4 THEN trim(f[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE)) THEN TRY_CAST(CASE WHEN len(f) = 4 THEN trim(f[3], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS DOUBLE) END AS rating,
           CASE WHEN regexp_full_match(CASE WHEN len(f) = 4 THEN trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END, '[+-]?[0-9]+') THEN TRY_CAST(CASE WHEN len(f) = 4 THEN trim(f[4], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS BIGINT) END AS timestamp
    FROM feed_text
), feed_judged AS (
    SELECT *,
           CASE WHEN line IS NULL THEN 'null_line'
                WHEN trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'empty'
                WHEN len(f) <> 4 THEN 'bad_field_count'
                WHEN userid IS NULL OR movieid IS NULL OR rating IS NULL OR timestamp IS NULL THEN 'bad_value'
           END AS reason
    FROM feed_typed
)
SELECT batch,
       coalesce(reason, CASE WHEN rating < 0 OR rating > 5 THEN 'out_of_range' ELSE 'loaded' END) AS outcome,
       CAST(count(*) AS BIGINT) AS rows
FROM feed_judged GROUP BY ALL
