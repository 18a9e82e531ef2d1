-- The mode label of each distinct route and type code.
SELECT DISTINCT dataset_id, route_id, route_type,
       CASE WHEN regexp_full_match(code, '3|11|20\d|70\d|71[0-6]|800') THEN 'bus'
            WHEN regexp_full_match(code, '0|5|90[0-6]') THEN 'tramway'
            WHEN regexp_full_match(code, '1|40[0-5]') THEN 'métro'
            WHEN regexp_full_match(code, '2|10\d|11[0-7]') THEN 'train'
            WHEN regexp_full_match(code, '4|6|7|12|1[0124]00|1[35]0[0-7]|170[0-2]') THEN 'autres'
            ELSE 'non renseigné' END AS mode
FROM (SELECT *, regexp_replace(route_type, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS code FROM gtfs_routes)
WHERE route_id IS NOT NULL
