-- Each located station route that reaches a rule of the compilation, with the winner of its group there.
-- uses: station_routes
WITH located AS (
    SELECT DISTINCT * REPLACE (nullif(regexp_replace(upper(agency_lang), 'FR-FR', 'FR'), '') AS agency_lang)
    FROM station_routes
    WHERE latitude IS NOT NULL
),
ranked AS (
    SELECT * REPLACE (CASE WHEN route_type = 'non renseigné'
                            AND 1000 * count(*) OVER (PARTITION BY route_type) < count(*) OVER ()
                           THEN 'autres' ELSE route_type END AS route_type),
           row_number() OVER (ORDER BY freq_ppm_max DESC, dataset_id, stop_id, route_id, date_extraction DESC) AS place
    FROM located
),
by_position AS (
    SELECT *, min(place) OVER (PARTITION BY stop_name_red, route_short_name, route_type, latitude, longitude) AS winner
    FROM ranked
),
by_ids AS (
    SELECT * REPLACE (min(place) OVER (PARTITION BY stop_id, stop_name_red, route_id, agency_id) AS winner)
    FROM by_position
    WHERE place = winner
),
by_cell AS (
    SELECT * REPLACE (min(place) OVER (PARTITION BY stop_name_red, route_short_name, route_type,
                                       round_even(latitude * 1000, 0), round_even(longitude * 1000, 0)) AS winner)
    FROM by_ids
    WHERE place = winner
)
SELECT *, 'same_position' AS rule FROM by_position
UNION ALL SELECT *, 'same_ids' FROM by_ids
UNION ALL SELECT *, 'same_cell' FROM by_cell
