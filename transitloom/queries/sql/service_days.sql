-- The same rule as for active services, for every date from 2026-09-01 to 2027-08-31.
WITH days AS (
    SELECT day::DATE AS service_date, strftime(day, '%Y%m%d') AS date, isodow(day) AS weekday
    FROM generate_series(DATE '2026-09-01', DATE '2027-08-31', INTERVAL 1 DAY) AS year(day)
)
SELECT * FROM (
    SELECT dataset_id, service_id, service_date
    FROM gtfs_calendar JOIN days ON date BETWEEN start_date AND end_date
    WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][weekday] = '1'
    UNION
    SELECT dataset_id, service_id, service_date FROM gtfs_calendar_dates JOIN days USING (date)
    WHERE exception_type = '1'
    EXCEPT
    SELECT dataset_id, service_id, service_date FROM gtfs_calendar_dates JOIN days USING (date)
    WHERE exception_type = '2'
)
WHERE service_id IS NOT NULL
