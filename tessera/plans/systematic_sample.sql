-- Every second trip record in arrival order.
WITH numbered AS (
    SELECT CAST(row_number() OVER (ORDER BY ingest_ts NULLS FIRST, trip_id NULLS FIRST, vendor NULLS FIRST,
                pickup_time NULLS FIRST, dropoff_time NULLS FIRST, passengers NULLS FIRST,
                distance NULLS FIRST, fare NULLS FIRST, pickup NULLS FIRST, dropoff NULLS FIRST) - 1 AS BIGINT) AS ordinal,
           *
    FROM trips
)
SELECT ordinal, trip_id, vendor, pickup_time, dropoff_time, passengers, distance, fare, pickup, dropoff, ingest_ts
FROM numbered WHERE ordinal % 2 = 0
