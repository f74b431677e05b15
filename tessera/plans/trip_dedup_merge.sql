-- One row per trip_id: the latest delivery, ties by the other columns (NULLs smallest).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY ingest_ts DESC NULLS LAST, vendor DESC NULLS LAST,
               pickup_time DESC NULLS LAST, dropoff_time DESC NULLS LAST, passengers DESC NULLS LAST,
               distance DESC NULLS LAST, fare DESC NULLS LAST, pickup DESC NULLS LAST, dropoff DESC NULLS LAST) AS rn
    FROM trips
)
SELECT trip_id, vendor, pickup_time, dropoff_time, passengers, distance, fare, pickup, dropoff, ingest_ts
FROM ranked WHERE rn = 1
