-- The most trips under way at the start of any trip, per feed and mode.
-- uses: day_timetable
WITH trips AS (
    SELECT dataset_id, mode, trip_id, min(departure_s) AS starts, max(arrival_s) AS ends
    FROM day_timetable
    GROUP BY ALL
    HAVING ends > starts
),
loads AS (
    SELECT dataset_id, mode, a.trip_id, a.starts, count(*) AS under_way
    FROM trips a JOIN trips b USING (dataset_id, mode)
    WHERE b.starts <= a.starts AND a.starts < b.ends
    GROUP BY ALL
)
SELECT dataset_id, mode, count(*) AS n_trips, max(under_way) AS max_vehicles,
       first(starts ORDER BY under_way DESC, starts) AS peak_s
FROM loads
GROUP BY ALL
