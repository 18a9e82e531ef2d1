-- Each route with completed names and every agency that has its agency id.
-- uses: feed_layouts
WITH agencies AS (
    SELECT dataset_id, row_no,
           CASE WHEN list_contains(layout, 'agency.agency_id') THEN dataset_id || '_' || agency_id ELSE '' END
               AS agency_id,
           agency_name, agency_lang
    FROM gtfs_agency LEFT JOIN feed_layouts USING (dataset_id)
    UNION
    SELECT dataset_id, 0, '', NULL, NULL FROM gtfs_routes ANTI JOIN gtfs_agency USING (dataset_id)
),
first_agencies AS (SELECT dataset_id, first(agency_id ORDER BY row_no) AS first_id FROM agencies GROUP BY ALL),
routes AS (
    SELECT dataset_id, route_id, route_type, route_short_name,
           CASE WHEN list_contains(layout, 'routes.route_long_name') THEN route_long_name ELSE route_short_name END
               AS route_long_name,
           CASE WHEN list_contains(layout, 'routes.agency_id') THEN dataset_id || '_' || agency_id ELSE first_id END
               AS agency_id
    FROM gtfs_routes JOIN first_agencies USING (dataset_id) LEFT JOIN feed_layouts USING (dataset_id)
    WHERE route_id IS NOT NULL
)
SELECT DISTINCT dataset_id, route_id, route_type,
       coalesce(nullif(route_short_name, ''), route_long_name) AS route_short_name, route_long_name,
       agency_id, agency_name, agency_lang
FROM routes LEFT JOIN agencies USING (dataset_id, agency_id)
