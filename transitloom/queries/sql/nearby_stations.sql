-- Pairs of served stations within 300 metres, which is less than 0.003 degrees of latitude.
-- uses: served_stations
SELECT a.dataset_id, a.station_id, b.dataset_id AS other_dataset_id, b.station_id AS other_station_id,
       2 * 6371000 * asin(sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS metres
FROM served_stations a JOIN served_stations b ON b.latitude BETWEEN a.latitude - 0.003 AND a.latitude + 0.003
WHERE (a.dataset_id, a.station_id) < (b.dataset_id, b.station_id) AND metres <= 300
