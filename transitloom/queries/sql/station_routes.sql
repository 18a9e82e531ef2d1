-- The most frequent route per station and line name in each successful feed, formatted for publication.
-- uses: principal_lines, feed_status, reduce_stop_names
WITH lines AS (
    SELECT *, dataset_id || '_' || station_id AS global_stop, dataset_id || '_' || route_id AS global_route,
           try_cast(stop_lat AS DOUBLE) AS lat, try_cast(stop_lon AS DOUBLE) AS lon
    FROM principal_lines JOIN feed_status USING (dataset_id)
    WHERE result = 'success'
    QUALIFY row_number() OVER (
        PARTITION BY dataset_id, station_id, route_short_name ORDER BY freq_ppm_max DESC, route_id) = 1
),
spelt AS (
    SELECT text, regexp_extract_all(regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '(?s).') AS chars
    FROM (SELECT stop_name AS text FROM lines UNION SELECT route_long_name FROM lines)
),
titles AS (
    SELECT text, array_to_string(list_transform(chars, lambda c, i:
               CASE WHEN i > 1 AND regexp_matches(chars[i - 1], '\pL') THEN lower(c) ELSE upper(c) END), '') AS title
    FROM spelt
)
SELECT global_stop AS stop_id, stop_title.title AS stop_name, stop_name_red, global_route AS route_id, route_type,
       route_short_name, route_title.title AS route_long_name, agency_id, agency_name, agency_lang, freq_ppm_max,
       ligne_ad, ligne_ad_partiel, '2026-10-26' AS date_extraction, dataset_id,
       CASE WHEN isfinite(lat) THEN lat END AS latitude, CASE WHEN isfinite(lon) THEN lon END AS longitude,
       coalesce(nullif(regexp_extract(global_stop, '[\pL\pM\p{Nd}_]+$'), ''), stop_name_red) AS stop_id_red,
       coalesce(nullif(regexp_extract(global_route, '[\pL\pM\p{Nd}_]+$'), ''), route_short_name) AS route_id_red
FROM lines
LEFT JOIN reduce_stop_names USING (stop_name)
LEFT JOIN titles stop_title ON stop_title.text = lines.stop_name
LEFT JOIN titles route_title ON route_title.text = lines.route_long_name
