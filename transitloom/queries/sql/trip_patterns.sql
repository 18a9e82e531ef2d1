-- The distinct station lists of each route and direction, ranked by use.
-- uses: day_timetable
WITH trips AS (
    SELECT dataset_id, route_id, direction_id, trip_id, list(station_id ORDER BY seq) AS stations
    FROM day_timetable
    GROUP BY ALL
)
SELECT dataset_id, route_id, direction_id,
       (row_number() OVER (PARTITION BY dataset_id, route_id, direction_id
                           ORDER BY count(*) DESC, min(trip_id)))::INTEGER AS pattern_rank,
       stations, count(*) AS n_trips, min(trip_id) AS first_trip_id
FROM trips
GROUP BY dataset_id, route_id, direction_id, stations
