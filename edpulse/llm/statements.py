"""Independent, brute-force DuckDB reference implementations of the queries that have exact results."""

from functools import reduce

from edpulse.llm.web_pages import (
    LINE_BREAK_PATTERN,
    HTML_ENTITIES,
    PAGE_LAYOUT_PATTERN,
    HIDDEN_CONTENT_PATTERN,
    HOST_PATTERN,
    OUTSIDE_CONTENT_PATTERN,
    TAG_PATTERN,
)

_ASCII_LOWER_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BENCHMARK_OVERLAP_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), doc_windows AS (
    SELECT doc_id, place, width, array_to_string(words[1:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM item_windows)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + width)) AS place
    FROM doc_windows JOIN item_windows USING (width, phrase)
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE docs AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT here, there FROM common JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, CAST(list_inner_product(q.vector, v.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""

_DECODED_LINE_SQL = reduce(
    lambda sql, pair: f"replace({sql}, $${pair[0]}$$, $${pair[1]}$$)",
    HTML_ENTITIES.items(),
    "line",
)

PAGES_WITHOUT_BOILERPLATE_SQL = rf"""
WITH RECURSIVE read AS (
    SELECT page_id, nullif(lower(regexp_extract(trim(url, ' '), '{HOST_PATTERN}', 1)), '') AS host,
           regexp_replace(regexp_replace(html, '{HIDDEN_CONTENT_PATTERN}', '', 'g'), '{LINE_BREAK_PATTERN}', chr(10), 'g') AS broken,
           string_split(regexp_replace(broken, '{TAG_PATTERN}', '', 'g'), chr(10)) AS lines,
           regexp_replace(regexp_replace(html, '{HIDDEN_CONTENT_PATTERN}', '', 'g'), '{OUTSIDE_CONTENT_PATTERN}', chr(10), 'g') AS inside,
           regexp_replace(regexp_replace(inside, '{PAGE_LAYOUT_PATTERN}', chr(10), 'g'), '{LINE_BREAK_PATTERN}', chr(10), 'g') AS unframed,
           string_split(regexp_replace(unframed, '{TAG_PATTERN}', '', 'g'), chr(10)) AS content_lines
    FROM pages
), placed AS (
    SELECT page_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM read
), decoded AS (
    SELECT *, {_DECODED_LINE_SQL} AS shown, regexp_replace(shown, '^[\s\v\xA0]+|[\s\v\xA0]+$', '', 'g') AS bare
    FROM placed WHERE line <> ''
), visible AS (
    SELECT page_id, host, array_to_string([{_DECODED_LINE_SQL} FOR line IN content_lines IF line <> ''], chr(10)) AS own,
           coalesce(array_to_string([{_DECODED_LINE_SQL} FOR line IN lines IF line <> ''], chr(10)), '') AS whole,
           CASE WHEN regexp_matches(own, '\S') THEN own WHEN lines IS NOT NULL THEN whole END AS text
    FROM read
), texts AS (
    SELECT page_id, host, dense_rank() OVER (ORDER BY text) AS text_id,
           regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS words
    FROM visible
), worded AS (
    SELECT text_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT text_id, words FROM texts)
), shingles AS (
    SELECT DISTINCT text_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM worded WINDOW ahead AS (PARTITION BY text_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY text_id) AS n_shingles FROM shingles
), links AS (
    SELECT a.text_id AS here, b.text_id AS there FROM sized a JOIN sized b USING (shingle)
    GROUP BY here, there, a.n_shingles, b.n_shingles HAVING 5 * count(*) >= 4 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT text_id, text_id AS other FROM texts
    UNION
    SELECT text_id, there FROM reached JOIN links ON here = other
), hosted AS (
    SELECT page_id, host, original, count(DISTINCT original) OVER (PARTITION BY host) AS host_pages
    FROM texts JOIN (SELECT text_id, min(other) AS original FROM reached GROUP BY text_id) USING (text_id)
), judged AS (
    SELECT *, count(DISTINCT original) OVER (PARTITION BY host, bare) AS n_pages,
           bare <> '' AND n_pages >= 3 AND 100 * n_pages > host_pages AS cut
    FROM decoded JOIN hosted USING (page_id)
), rebuilt AS (
    SELECT page_id, string_agg(shown, chr(10) ORDER BY place) FILTER (NOT cut) AS rest, count(*) FILTER (cut) AS n_cut
    FROM judged GROUP BY page_id
)
SELECT page_id, host, CASE WHEN lines IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(n_cut, 0) AS n_lines_cut
FROM read LEFT JOIN rebuilt USING (page_id)
"""
