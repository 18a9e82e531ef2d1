-- The size of each one-degree tile's extract of whole trips.
-- uses: day_timetable
WITH visits AS (
    SELECT DISTINCT dataset_id, trip_id, floor(latitude)::INTEGER AS tile_lat, floor(longitude)::INTEGER AS tile_lon
    FROM day_timetable
    WHERE latitude IS NOT NULL
)
SELECT tile_lat, tile_lon, count(DISTINCT dataset_id) AS n_feeds, count(DISTINCT (dataset_id, route_id)) AS n_routes,
       count(DISTINCT (dataset_id, trip_id)) AS n_trips, count(DISTINCT (dataset_id, station_id)) AS n_stations,
       count(*) AS n_calls
FROM visits JOIN day_timetable USING (dataset_id, trip_id)
GROUP BY ALL
