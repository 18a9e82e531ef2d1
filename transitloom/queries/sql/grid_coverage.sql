-- Peak supply per cell of 0.01 degrees, and per block of nine cells.
-- uses: national_station_routes
SELECT (floor(latitude * 100) + north)::INTEGER AS cell_lat, (floor(longitude * 100) + east)::INTEGER AS cell_lon,
       count(DISTINCT stop_id) FILTER (north = 0 AND east = 0) AS n_stations,
       coalesce(sum(freq_ppm_max) FILTER (north = 0 AND east = 0), 0)::BIGINT AS peak_calls,
       sum(freq_ppm_max)::BIGINT AS block_peak_calls, max(freq_ppm_max) AS block_best_frequency
FROM national_station_routes, range(-1, 2) AS lat_steps(north), range(-1, 2) AS lon_steps(east)
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
