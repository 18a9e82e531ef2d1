-- Nearby stations in both directions.
-- uses: nearby_stations
SELECT * FROM nearby_stations
UNION ALL SELECT other_dataset_id, other_station_id, dataset_id, station_id, metres FROM nearby_stations
