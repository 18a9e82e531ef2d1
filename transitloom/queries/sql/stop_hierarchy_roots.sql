-- Where each stop's chain of parents ends, followed one link at a time.
-- uses: clean_stops
WITH RECURSIVE climb AS (
    SELECT dataset_id, stop_id, [stop_id] AS path, station_id AS next_id FROM clean_stops
    UNION ALL
    SELECT climb.dataset_id, climb.stop_id, path || [next_id], above.station_id
    FROM climb JOIN clean_stops above ON above.dataset_id = climb.dataset_id AND above.stop_id = next_id
    WHERE NOT list_contains(path, next_id)
)
SELECT dataset_id, stop_id,
       CASE WHEN next_id = path[-1] THEN 'root' WHEN list_contains(path, next_id) THEN 'cycle' ELSE 'dangling' END
           AS outcome,
       CASE WHEN outcome = 'root' THEN next_id END AS root_id,
       CASE WHEN outcome = 'root' THEN len(path) - 1 END::INTEGER AS depth
FROM climb
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY dataset_id, stop_id)
