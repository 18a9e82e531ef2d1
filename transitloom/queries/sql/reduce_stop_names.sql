-- The slug and reduced form of each stop name. DuckDB has no NFKD, so the common ligatures are spelt out.
WITH slugs AS (
    SELECT DISTINCT stop_name,
           trim(regexp_replace(lower(strip_accents(replace(replace(stop_name, 'ﬁ', 'fi'), 'ﬂ', 'fl'))),
                               '\PL+', ' ', 'g')) AS slug
    FROM gtfs_stops
),
vocabulary AS (
    SELECT string_split('le la les de du des un une et en au aux par sur sous pour dans ce se sa son ses que qui '
                        || 'ne pas plus ou il elle ils elles je tu nous vous mon ton rer terminus hall depart '
                        || 'arrivee', ' ') AS stopwords,
           MAP {'saint': 'st', 'sainte': 'ste', 'route': 'rte', 'chemin': 'ch', 'boulevard': 'bd', 'avenue': 'av'}
               AS abbreviations
)
SELECT stop_name, slug,
       coalesce(nullif(array_to_string(
           [coalesce(abbreviations[word], word) FOR word IN string_split(slug, ' ')
            IF length(word) > 1 AND NOT list_contains(stopwords, word)], ' '), ''), lower(stop_name)) AS stop_name_red
FROM slugs, vocabulary
