-- Each feed's five stations with the most lines.
-- uses: station_routes
WITH stations AS (
    SELECT dataset_id, stop_id, min(stop_name) AS stop_name, count(DISTINCT route_short_name) AS n_lines,
           count(DISTINCT route_type) AS n_modes, sum(freq_ppm_max)::BIGINT AS peak_calls
    FROM station_routes
    GROUP BY ALL
)
SELECT dataset_id,
       (row_number() OVER (PARTITION BY dataset_id ORDER BY n_lines DESC, peak_calls DESC, stop_id))::INTEGER
           AS station_rank,
       * EXCLUDE (dataset_id)
FROM stations
WHERE n_lines >= 2
QUALIFY station_rank <= 5
