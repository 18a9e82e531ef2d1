-- Each station's timed calls per hour of the clock.
-- uses: day_timetable
SELECT dataset_id, station_id, departure_s // 3600 % 24 AS hour, count(*) AS n_calls,
       count(DISTINCT route_id) AS n_routes,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset_id, station_id) AS share
FROM day_timetable
WHERE departure_s IS NOT NULL
GROUP BY 1, 2, 3
