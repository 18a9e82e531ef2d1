-- Untimed calls spaced evenly, by position, between the nearest timed calls of their trip.
-- uses: clean_stop_times
WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, trip_id ORDER BY seq) AS n FROM clean_stop_times
),
around AS (
    SELECT dataset_id, trip_id, blank.seq,
           blank.n - max(timed.n) FILTER (timed.n < blank.n) AS since,
           min(timed.n) FILTER (timed.n > blank.n) - blank.n AS until,
           arg_max(timed.departure_s, timed.n) FILTER (timed.n < blank.n) AS left_at,
           arg_min(timed.arrival_s, timed.n) FILTER (timed.n > blank.n) AS due_at
    FROM calls blank JOIN calls timed USING (dataset_id, trip_id)
    WHERE blank.arrival_s IS NULL AND timed.arrival_s IS NOT NULL
    GROUP BY dataset_id, trip_id, blank.seq, blank.n
),
filled AS (SELECT *, (left_at + floor((due_at - left_at) * since / (since + until)))::INTEGER AS time FROM around)
SELECT dataset_id, trip_id, seq, stop_id, coalesce(arrival_s, time) AS arrival_s,
       coalesce(departure_s, time) AS departure_s, time IS NOT NULL AS interpolated
FROM calls LEFT JOIN filled USING (dataset_id, trip_id, seq)
