-- The peak frequency on each date from 2026-10-26 to 2026-11-01.
-- uses: distinct_calls, service_days, stop_stations, route_agencies
WITH trips AS (
    SELECT DISTINCT dataset_id, trip_id, route_id, isodow(service_date) AS weekday
    FROM gtfs_trips JOIN service_days USING (dataset_id, service_id)
    WHERE service_date BETWEEN DATE '2026-10-26' AND DATE '2026-11-01'
),
counts AS (
    SELECT dataset_id, station_id, route_id, route_type, stop_id, stop_sequence, weekday,
           count(*) FILTER (arrival_hour IN (7, 8) AND '0' IN (pickup_type, drop_off_type)) AS n
    FROM distinct_calls
    JOIN trips USING (dataset_id, trip_id)
    JOIN stop_stations USING (dataset_id, stop_id)
    JOIN route_agencies USING (dataset_id, route_id)
    GROUP BY ALL
)
SELECT dataset_id, station_id, route_id,
       max(n) FILTER (weekday = 1) AS freq_mon, max(n) FILTER (weekday = 2) AS freq_tue,
       max(n) FILTER (weekday = 3) AS freq_wed, max(n) FILTER (weekday = 4) AS freq_thu,
       max(n) FILTER (weekday = 5) AS freq_fri, max(n) FILTER (weekday = 6) AS freq_sat,
       max(n) FILTER (weekday = 7) AS freq_sun
FROM counts
GROUP BY ALL
