-- The first reason why each feed can't be processed on Monday 2026-10-26, or success.
-- uses: validate_feeds, peak_frequency
WITH patterns AS (FROM gtfs_calendar JOIN feed_layouts USING (dataset_id) WHERE list_contains(layout, 'calendar')),
exceptions AS (
    FROM gtfs_calendar_dates JOIN feed_layouts USING (dataset_id) WHERE list_contains(layout, 'calendar_dates')
),
services AS (
    SELECT dataset_id, service_id FROM patterns WHERE monday = '1' AND '20261026' BETWEEN start_date AND end_date
    UNION SELECT dataset_id, service_id FROM exceptions WHERE date = '20261026' AND exception_type = '1'
    EXCEPT SELECT dataset_id, service_id FROM exceptions WHERE date = '20261026' AND exception_type = '2'
)
SELECT dataset_id, CASE
    WHEN problem IS NOT NULL THEN problem
    WHEN dataset_id NOT IN (SELECT dataset_id FROM gtfs_stops WHERE stop_id IS NOT NULL) THEN 'no stops'
    WHEN dataset_id IN (SELECT dataset_id FROM patterns) AND list_contains(layout, 'calendar.monday')
            AND NOT list_has_all(layout, ['calendar.start_date', 'calendar.end_date', 'calendar.service_id'])
        OR dataset_id IN (SELECT dataset_id FROM exceptions)
            AND NOT list_contains(layout, 'calendar_dates.date')
        OR dataset_id IN (SELECT dataset_id FROM exceptions WHERE date = '20261026')
            AND NOT list_has_all(layout, ['calendar_dates.exception_type', 'calendar_dates.service_id'])
        THEN 'processing error'
    WHEN dataset_id NOT IN (SELECT dataset_id FROM services WHERE service_id IS NOT NULL) THEN 'no services'
    WHEN NOT list_has_all(layout, ['trips.service_id', 'routes.route_type', 'stops.stop_name', 'stops.stop_lat',
                                   'stops.stop_lon'])
        OR NOT list_has_any(layout, ['routes.route_short_name', 'routes.route_long_name'])
        OR NOT list_contains(layout, 'stop_times.stop_sequence')
            AND dataset_id IN (SELECT dataset_id FROM peak_frequency WHERE freq_ppm_max > 0)
        THEN 'processing error'
    ELSE 'success' END AS result
FROM validate_feeds JOIN feed_layouts USING (dataset_id)
