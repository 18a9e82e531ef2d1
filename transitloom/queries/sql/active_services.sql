-- The services that are scheduled or added on Monday 2026-10-26, and not removed.
SELECT * FROM (
    SELECT dataset_id, service_id FROM gtfs_calendar WHERE monday = '1' AND '20261026' BETWEEN start_date AND end_date
    UNION SELECT dataset_id, service_id FROM gtfs_calendar_dates WHERE date = '20261026' AND exception_type = '1'
    EXCEPT SELECT dataset_id, service_id FROM gtfs_calendar_dates WHERE date = '20261026' AND exception_type = '2'
)
WHERE service_id IS NOT NULL
