-- The smallest usable typed row per trip and sequence number.
WITH matched AS (
    SELECT dataset_id, trip_id, stop_id, stop_sequence::INTEGER AS seq,
           [regexp_extract(text, '^ *(\d{1,3}):([0-5]\d):([0-5]\d) *$', ['h', 'm', 's'])
            FOR text IN [arrival_time, departure_time]] AS clocks
    FROM gtfs_stop_times
    WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND regexp_full_match(stop_sequence, ' *\d{1,9} *')
),
timed AS (
    SELECT *, [3600 * try_cast(t.h AS INTEGER) + 60 * try_cast(t.m AS INTEGER) + try_cast(t.s AS INTEGER)
               FOR t IN clocks] AS times
    FROM matched
)
SELECT dataset_id, trip_id, seq, stop_id,
       coalesce(times[1], times[2]) AS arrival_s, coalesce(times[2], times[1]) AS departure_s
FROM timed
QUALIFY row_number() OVER (PARTITION BY dataset_id, trip_id, seq ORDER BY arrival_s, departure_s, stop_id) = 1
