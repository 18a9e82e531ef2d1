-- National totals by kind of territory and mode, with subtotals.
-- uses: national_station_routes, catalog_resources
WITH territories AS (
    SELECT resources_id::VARCHAR AS dataset_id, first(categorie_geo ORDER BY catalog_pos, resource_pos) AS territory
    FROM catalog_resources
    GROUP BY ALL
)
SELECT level, CASE WHEN level IN ('both', 'geo') THEN territory END AS categorie_geo,
       CASE WHEN level IN ('both', 'mode') THEN route_type END AS route_type,
       count(*) AS n_rows, count(DISTINCT dataset_id) AS n_feeds, count(DISTINCT stop_id) AS n_stations,
       count(DISTINCT route_id) AS n_routes, avg(freq_ppm_max) AS mean_frequency,
       avg(ligne_ad::INTEGER) AS on_demand_share
FROM national_station_routes LEFT JOIN territories USING (dataset_id),
     unnest(['both', 'geo', 'mode', 'all']) AS levels(level)
GROUP BY 1, 2, 3
