-- Totals per station of the day's timetable.
-- uses: day_timetable
SELECT dataset_id, station_id, station_name, latitude, longitude, count(*) AS n_calls,
       count(DISTINCT route_id) AS n_routes, list_sort(list(DISTINCT mode)) AS modes,
       min(departure_s) AS first_s, max(departure_s) AS last_s
FROM day_timetable
GROUP BY ALL
