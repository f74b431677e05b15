-- Businesses carrying Fashion, Food or Cafes.
WITH biz_raw AS (
    SELECT record FROM business_records
    WHERE json_valid(record) AND json_type(record) = 'OBJECT'
), biz_text AS (
    SELECT json_extract_string(record, '$.business_id') AS business_id,
           json_extract_string(record, '$.name') AS name,
           json_extract_string(record, '$.full_address') AS full_address,
           json_extract_string(record, '$.city') AS city,
           json_extract_string(record, '$.state') AS state,
           CASE json_type(record, '$.categories')
                WHEN 'ARRAY' THEN CAST(json_extract(record, '$.categories') AS VARCHAR[])
                WHEN 'VARCHAR' THEN [json_extract_string(record, '$.categories')]
           END AS categories,
           CASE WHEN json_type(record, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
                THEN trim(json_extract_string(record, '$.latitude'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS lat_s,
           CASE WHEN json_type(record, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR')
                THEN trim(json_extract_string(record, '$.longitude'), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) END AS lon_s
    FROM biz_raw
), businesses AS (
    SELECT business_id, name, full_address, city, state, categories,
           CASE WHEN regexp_full_match(lat_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(lat_s AS DOUBLE)) THEN TRY_CAST(lat_s AS DOUBLE) END AS latitude, CASE WHEN regexp_full_match(lon_s, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(lon_s AS DOUBLE)) THEN TRY_CAST(lon_s AS DOUBLE) END AS longitude
    FROM biz_text
)
SELECT business_id, name, categories, latitude, longitude FROM businesses
WHERE coalesce(list_has_any(categories, ['Fashion', 'Food', 'Cafes']), false)
