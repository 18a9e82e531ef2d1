-- Each two consecutive calls of a trip.
-- uses: numbered_calls
SELECT a.dataset_id, a.trip_id, a.seq, a.route_id, a.mode, a.station_id AS from_station, b.station_id AS to_station,
       a.departure_s AS depart_s, b.arrival_s AS arrive_s, b.arrival_s - a.departure_s AS run_s,
       2 * 6371000 * asin(sqrt(
           sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS metres
FROM numbered_calls a
JOIN numbered_calls b ON b.dataset_id = a.dataset_id AND b.trip_id = a.trip_id AND b.n = a.n + 1
