-- The day's calls, numbered along their trip.
-- uses: day_timetable
SELECT *, row_number() OVER (PARTITION BY dataset_id, trip_id ORDER BY seq) AS n,
       count(*) OVER (PARTITION BY dataset_id, trip_id) AS n_calls
FROM day_timetable
