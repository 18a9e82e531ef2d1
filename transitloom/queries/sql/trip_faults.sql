-- The calls with each kind of fault, per trip.
-- uses: clean_stop_times, clean_stops
WITH calls AS (
    SELECT *, seq = min(seq) OVER trip AS is_first, seq = max(seq) OVER trip AS is_last,
           max(CASE WHEN arrival_s IS NOT NULL THEN seq END)
               OVER (trip ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_seq
    FROM clean_stop_times LEFT JOIN clean_stops USING (dataset_id, stop_id)
    WINDOW trip AS (PARTITION BY dataset_id, trip_id)
),
hops AS (
    SELECT b.*, b.arrival_s - a.departure_s AS seconds,
           2 * 6371000 * asin(sqrt(
               sin(radians(b.latitude - a.latitude) / 2) ** 2 + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS metres
    FROM calls b LEFT JOIN calls a ON a.dataset_id = b.dataset_id AND a.trip_id = b.trip_id AND a.seq = b.previous_seq
),
faults AS (
    SELECT *, 'single_call' AS fault FROM hops WHERE is_first AND is_last
    UNION ALL SELECT *, 'untimed_end' FROM hops WHERE (is_first OR is_last) AND arrival_s IS NULL
    UNION ALL SELECT *, 'leaves_early' FROM hops WHERE departure_s < arrival_s
    UNION ALL SELECT *, 'backwards' FROM hops WHERE seconds < 0
    UNION ALL SELECT *, 'too_fast' FROM hops WHERE seconds >= 0 AND metres > 100 * (seconds + 60)
)
SELECT dataset_id, trip_id, fault, count(*) AS n_calls, min(seq) AS first_seq FROM faults GROUP BY ALL
