-- Counts per feed, table and column.
-- uses: feed_layouts
WITH cells AS (
    SELECT 'agency' AS table_name, * FROM (SELECT * EXCLUDE (row_no) FROM gtfs_agency)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE dataset_id)))
    UNION ALL SELECT 'stops', * FROM gtfs_stops
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE dataset_id)))
    UNION ALL SELECT 'routes', * FROM gtfs_routes
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE dataset_id)))
    UNION ALL SELECT 'trips', * FROM gtfs_trips
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE dataset_id)))
    UNION ALL SELECT 'stop_times', * FROM gtfs_stop_times
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE dataset_id)))
    UNION ALL SELECT 'calendar', * FROM gtfs_calendar
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE dataset_id)))
    UNION ALL SELECT 'calendar_dates', * FROM gtfs_calendar_dates
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE dataset_id)))
),
profile AS (
    SELECT dataset_id, table_name, column_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
           count(*) FILTER (value = '') AS n_empty, count(DISTINCT value) AS n_distinct,
           max(length(value))::INTEGER AS max_length
    FROM cells
    GROUP BY ALL
)
SELECT dataset_id, table_name, column_name,
       coalesce(list_contains(layout, table_name || '.' || column_name), false) AS declared,
       n_rows, n_null, n_empty, n_distinct, max_length
FROM profile LEFT JOIN feed_layouts USING (dataset_id)
