-- The rule that removes each station route, and the final winner that stands for it.
-- uses: compilation_steps
SELECT one.dataset_id, one.stop_id, one.route_id,
       CASE WHEN one.winner != one.place THEN one.rule WHEN two.winner != one.place THEN two.rule
            WHEN three.winner != one.place THEN three.rule ELSE 'kept' END AS outcome,
       kept.dataset_id AS kept_dataset_id, kept.stop_id AS kept_stop_id, kept.route_id AS kept_route_id
FROM compilation_steps one
JOIN compilation_steps two ON two.rule = 'same_ids' AND two.place = one.winner
JOIN compilation_steps three ON three.rule = 'same_cell' AND three.place = two.winner
JOIN compilation_steps kept ON kept.rule = 'same_cell' AND kept.place = three.winner
WHERE one.rule = 'same_position'
UNION ALL
SELECT dataset_id, stop_id, route_id, 'unlocated', NULL, NULL, NULL FROM station_routes WHERE latitude IS NULL
