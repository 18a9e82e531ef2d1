-- Kilometres, hours and commercial speed per route.
-- uses: trip_legs
WITH trips AS (
    SELECT dataset_id, route_id, mode, trip_id, coalesce(sum(metres), 0) / 1000 AS km,
           (last(arrive_s ORDER BY seq) - first(depart_s ORDER BY seq)) / 3600 AS hours,
           bool_and(metres IS NOT NULL) AS located
    FROM trip_legs
    GROUP BY ALL
)
SELECT dataset_id, route_id, mode, count(*) AS n_trips, sum(km) AS vehicle_km,
       coalesce(sum(hours) FILTER (hours > 0), 0) AS vehicle_hours,
       sum(km) FILTER (hours > 0 AND located) / sum(hours) FILTER (hours > 0 AND located) AS speed_kmh
FROM trips
GROUP BY ALL
