-- Null keys, repeated rows and keys with differing rows, per feed and table.
WITH keyed AS (
    SELECT dataset_id, 'agency' AS table_name, [agency_id] AS key, [agency_name, agency_url, agency_lang] AS content
    FROM gtfs_agency
    UNION ALL SELECT dataset_id, 'stops', [stop_id], [*COLUMNS(*)] FROM gtfs_stops
    UNION ALL SELECT dataset_id, 'routes', [route_id], [*COLUMNS(*)] FROM gtfs_routes
    UNION ALL SELECT dataset_id, 'trips', [trip_id], [*COLUMNS(*)] FROM gtfs_trips
    UNION ALL SELECT dataset_id, 'stop_times', [trip_id, stop_sequence], [*COLUMNS(*)] FROM gtfs_stop_times
    UNION ALL SELECT dataset_id, 'calendar', [service_id], [*COLUMNS(*)] FROM gtfs_calendar
    UNION ALL SELECT dataset_id, 'calendar_dates', [service_id, date], [*COLUMNS(*)] FROM gtfs_calendar_dates
),
per_key AS (
    SELECT dataset_id, table_name, key, list_count(key) = len(key) AS whole,
           count(*) AS n, count(DISTINCT content) AS versions
    FROM keyed
    GROUP BY dataset_id, table_name, key
)
SELECT dataset_id, table_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS n_null_keys,
       coalesce(sum(n - versions) FILTER (whole), 0)::BIGINT AS n_repeats,
       count(*) FILTER (whole AND versions > 1) AS n_conflicts
FROM per_key
GROUP BY ALL
