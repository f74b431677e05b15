-- Tag (text before the first comma) and numeric key of each line.
WITH tag_parts AS (
    SELECT line, string_split(line, ',') AS f FROM tagged_lines
), tagged AS (
    SELECT line, f[1] AS tag,
           CASE WHEN len(f) >= 2 THEN CASE WHEN regexp_full_match(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(f[2], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END END AS key
    FROM tag_parts
)
SELECT line, tag, key FROM tagged
