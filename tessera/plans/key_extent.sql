-- Extent of the rating column.
SELECT CAST(min(rating) AS DOUBLE) AS min_value, CAST(max(rating) AS DOUBLE) AS max_value,
       CAST(count(rating) AS BIGINT) AS non_null
FROM ratings
