-- The most events from 07:00 to 08:59 at one stop and sequence, per station and route.
-- uses: stop_events
SELECT dataset_id, station_id, route_id, route_type, max(n) AS freq_ppm_max
FROM (
    SELECT dataset_id, station_id, route_id, route_type, stop_id, stop_sequence,
           count(*) FILTER (arrival_hour IN (7, 8) AND '0' IN (pickup_type, drop_off_type)) AS n
    FROM stop_events
    GROUP BY ALL
)
GROUP BY ALL
