-- Other businesses sharing a category within one mile, as a plain self-join.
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
), eligible AS (
    SELECT DISTINCT business_id, latitude, longitude, unnest(categories) AS category
    FROM businesses
    WHERE business_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND len(categories) > 0
), pairs AS (
    SELECT DISTINCT a.business_id AS a_id, b.business_id AS b_id
    FROM eligible a JOIN eligible b ON a.category = b.category AND a.business_id <> b.business_id
    WHERE (3959.0 * 2 * atan2(sqrt(least(sin((radians(b.latitude) - radians(a.latitude)) / 2) * sin((radians(b.latitude) - radians(a.latitude)) / 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin((radians(b.longitude) - radians(a.longitude)) / 2) * sin((radians(b.longitude) - radians(a.longitude)) / 2), 1.0)), sqrt(1 - least(sin((radians(b.latitude) - radians(a.latitude)) / 2) * sin((radians(b.latitude) - radians(a.latitude)) / 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin((radians(b.longitude) - radians(a.longitude)) / 2) * sin((radians(b.longitude) - radians(a.longitude)) / 2), 1.0)))) <= 1.0
), ids AS (SELECT DISTINCT business_id FROM eligible)
SELECT ids.business_id, CAST(count(p.b_id) AS BIGINT) AS competitors
FROM ids LEFT JOIN pairs p ON ids.business_id = p.a_id
GROUP BY ids.business_id
