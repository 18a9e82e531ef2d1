-- Each station's nearby station with the closest name, per other feed.
-- DuckDB counts edits in bytes, so each pair of names is first respelt with one byte per character.
-- uses: named_walks
WITH spelt AS (
    SELECT *, regexp_extract_all(name, '(?s).') AS chars, regexp_extract_all(other_name, '(?s).') AS other_chars,
           list_sort(list_distinct(chars || other_chars)) AS alphabet
    FROM named_walks
    WHERE dataset_id != other_dataset_id
),
compared AS (
    SELECT *, levenshtein(array_to_string([chr(list_position(alphabet, c)) FOR c IN chars], ''),
                          array_to_string([chr(list_position(alphabet, c)) FOR c IN other_chars], '')) AS edits
    FROM spelt
)
SELECT dataset_id, station_id, other_dataset_id, other_station_id, edits::INTEGER AS edits, metres
FROM compared
WHERE 5 * edits <= greatest(len(chars), len(other_chars))
QUALIFY row_number() OVER (
    PARTITION BY dataset_id, station_id, other_dataset_id ORDER BY edits, round(metres), other_station_id) = 1
