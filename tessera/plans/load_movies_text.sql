-- Movies written as '_'-separated lines and read back: lines of exactly three fields.
WITH lines AS (
    SELECT coalesce(CAST(movieid AS VARCHAR), '') || '_' || coalesce(title, '') || '_' || coalesce(genre, '') AS line
    FROM movies
), fields AS (
    SELECT string_split(line, '_') AS f FROM lines
)
SELECT CASE WHEN regexp_full_match(trim(f[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS movieid1,
       CASE WHEN f[2] <> '' THEN f[2] END AS title,
       CASE WHEN f[3] <> '' THEN f[3] END AS genre
FROM fields
WHERE len(f) = 3 AND CASE WHEN regexp_full_match(trim(f[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END IS NOT NULL
