-- One row per station and route, for the best-ranked mode of each line name in a feed.
-- uses: peak_frequency, on_demand_routes, route_modes
WITH pairs AS (
    SELECT * FROM stop_events
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, station_id, route_id
        ORDER BY stop_name, stop_lat, stop_lon, route_type, route_short_name, route_long_name, agency_id,
                 agency_name, agency_lang) = 1
),
labelled AS (
    SELECT dataset_id, station_id, route_id, stop_name, stop_lat, stop_lon,
           mode || CASE WHEN ligne_ad THEN ' TAD' ELSE '' END AS route_type,
           route_short_name, route_long_name, agency_id, agency_name, agency_lang, freq_ppm_max, ligne_ad,
           ligne_ad_partiel
    FROM pairs
    JOIN peak_frequency USING (dataset_id, station_id, route_id)
    JOIN route_modes USING (dataset_id, route_id)
    JOIN on_demand_routes USING (dataset_id, route_id)
    WHERE peak_frequency.route_type IS NOT DISTINCT FROM pairs.route_type
      AND route_modes.route_type IS NOT DISTINCT FROM pairs.route_type
      AND route_short_name IS NOT NULL
)
SELECT * FROM labelled
QUALIFY rank() OVER (
    PARTITION BY dataset_id, route_short_name
    ORDER BY CASE route_type WHEN 'train' THEN 1 WHEN 'métro' THEN 2 WHEN 'tramway' THEN 3
                             WHEN 'bus' THEN 4 WHEN 'bus TAD' THEN 4 ELSE 999 END) = 1
