"""DuckDB SQL reference implementations of the corpus jobs, used to verify their results in tests."""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

_ASCII_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

LINE_DEDUP = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'), {_ASCII_TRANSLATE_ARGS}) AS key
    FROM lines
),
judged AS (SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

JACCARD_JOIN = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_TRANSLATE_ARGS}), '[^ \x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

URL_RULES = f"""
WITH rules(verdict, parent, start) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
),
addressed AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_ASCII_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, parent || start AS rule, verdict
FROM addressed LEFT JOIN rules ON ends_with('.' || host, '.' || parent) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

WORD_OCCURRENCES = rf"SELECT doc_id, unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[a-z\xC0-\xFF]+')) AS word FROM documents"

# Reads the ``occurrences`` table. Neighbours share a ``gap`` key: the word with a wildcard substituted or inserted.
VARIANTS_OF_OCCURRENCES = """
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
),
places AS (SELECT *, unnest(range(length(word) + 1)) AS place FROM words),
blanked AS (SELECT word, n, left(word, place) || '_' || substr(word, place + 2) AS gap FROM places),
widened AS (SELECT word, n, left(word, place) || '_' || substr(word, place + 1) AS gap FROM places),
gaps AS (FROM blanked UNION FROM widened),
near AS (SELECT DISTINCT a.word, b.word AS other, b.n FROM gaps a JOIN gaps b USING (gap) WHERE a.word <> b.word),
best AS (
    SELECT word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near GROUP BY word
),
formed AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(other_n >= 2 * n, other, NULL) AS form, if(other_n >= 2 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
chains AS (
    SELECT word, word AS root, form AS next FROM formed
    UNION ALL
    SELECT chains.word, formed.word, formed.form FROM chains JOIN formed ON formed.word = chains.next
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN chains USING (word) WHERE next IS NULL
"""

SPELLING_VARIANTS = (
    f"WITH occurrences AS ({WORD_OCCURRENCES}) FROM ({VARIANTS_OF_OCCURRENCES})"
)

_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_DECONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS MATERIALIZED (
    SELECT item_id, width, array_to_string(words[place + 1 : place + width], ' ') AS passage
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS place FROM items WHERE width > 0)
),
doc_windows AS (
    SELECT doc_id, width, unnest(places) AS place,
           unnest(list_transform(places, lambda i: array_to_string(words[i + 1 : i + width], ' '))) AS passage
    FROM (SELECT *, range(len(words) - width + 1) AS places FROM docs, (SELECT DISTINCT width FROM item_windows))
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
          FROM doc_windows JOIN item_windows USING (width, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
