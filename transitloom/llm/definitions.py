"""DuckDB reference queries over `documents` for the corpus query columns that can be expressed in plain SQL."""

# Reference SQL for the leading columns of `queries.quality_verdicts`.
BASE_QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS spelled
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    FROM windows WHERE spelled IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# Reference SQL for the leading columns of `queries.personal_data_spans`.
BASE_PERSONAL_DATA = r"""
WITH kinds(kind_no, kind, pattern) AS (VALUES
    (1, 'email', '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'),
    (2, 'ip', '[0-9]+(\.[0-9]+){3}'),
    (3, 'card', '[0-9]([ -]?[0-9])+'),
    (4, 'phone', '\+[0-9][ ().0-9-]+[0-9]')
), scanned AS (
    SELECT doc_id, kind_no, kind,
           regexp_extract_all(text, pattern) AS hits, regexp_split_to_array(text, pattern) AS gaps
    FROM documents, kinds
), matches AS (
    SELECT doc_id, kind_no, kind, unnest(hits) AS hit, unnest(gaps) AS gap, generate_subscripts(gaps, 1) AS hit_no
    FROM scanned
), placed AS (
    SELECT *, sum(length(gap) + length(hit)) OVER (PARTITION BY doc_id, kind ORDER BY hit_no) AS hit_end,
           regexp_extract_all(reverse(hit), '[0-9]')::INT[] AS digits
    FROM matches WHERE hit IS NOT NULL
), spans AS (
    FROM placed WHERE CASE kind
        WHEN 'email' THEN true
        WHEN 'ip' THEN list_max([try_cast(part AS DOUBLE) FOR part IN string_split(hit, '.')]) <= 255
        WHEN 'card' THEN len(digits) BETWEEN 16 AND 19
            AND list_sum([if(i % 2 = 1, digit, 2 * digit % 10 + digit // 5) FOR digit, i IN digits]) % 10 = 0
        WHEN 'phone' THEN len(digits) BETWEEN 8 AND 15
    END
)
SELECT doc_id, count(*) FILTER (kind = 'email') AS n_email, count(*) FILTER (kind = 'ip') AS n_ip,
       count(*) FILTER (kind = 'card') AS n_card, count(*) FILTER (kind = 'phone') AS n_phone,
       sha256(coalesce(
           string_agg(kind || ':' || hit_end - length(hit) || ':' || hit_end, ',' ORDER BY kind_no, hit_end), ''
       )) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id)
GROUP BY doc_id
"""
