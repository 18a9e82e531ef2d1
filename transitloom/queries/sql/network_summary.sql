-- Each valid feed's agency names and the span of the dates in its calendars.
-- uses: validate_feeds
WITH dates AS (
    SELECT dataset_id, start_date AS date FROM gtfs_calendar
    UNION ALL SELECT dataset_id, end_date FROM gtfs_calendar
    UNION ALL SELECT dataset_id, date FROM gtfs_calendar_dates
),
periods AS (SELECT dataset_id, min(date) AS date_min_observed, max(date) AS date_max_observed FROM dates GROUP BY ALL),
agencies AS (
    SELECT dataset_id, string_agg(DISTINCT agency_name, ', ' ORDER BY agency_name) AS names
    FROM gtfs_agency
    GROUP BY ALL
)
SELECT dataset_id AS resources_id,
       CASE WHEN list_contains(layout, 'agency.agency_name') THEN coalesce(names, '') END AS agency_name,
       date_min_observed, date_max_observed,
       NOT coalesce('20261026' BETWEEN date_min_observed AND date_max_observed, false) AS hors_periode
FROM validate_feeds
JOIN feed_layouts USING (dataset_id)
LEFT JOIN periods USING (dataset_id)
LEFT JOIN agencies USING (dataset_id)
WHERE problem IS NULL
