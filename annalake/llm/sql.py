"""Brute-force DuckDB reference queries for the corpus jobs. Input tables must have unique ids."""

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

_COMPONENTS = """
reach(id, other) AS (SELECT id, id FROM nodes UNION SELECT id, b FROM reach JOIN links ON other = a),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

EMBEDDING_NEAR_DUPLICATES = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y USING (label)
    WHERE x.id != y.id AND list_cosine_similarity(x.v, y.v) >= 0.93
),
{_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
FROM components
"""

REPEATED_LINES = f"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) - 1 AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
words AS (
    SELECT doc_id, line_no, len(words) AS size, unnest(words) AS word
    FROM (SELECT *, list_distinct({_WORDS.format("lower(line)")}) AS words FROM lines)
),
removed AS (
    SELECT DISTINCT a.doc_id, a.line_no, true AS removed
    FROM words a JOIN words b ON a.word = b.word AND (a.doc_id, a.line_no) > (b.doc_id, b.line_no)
    GROUP BY a.doc_id, a.line_no, a.size, b.doc_id, b.line_no, b.size
    HAVING 10 * count(*) >= 8 * (a.size + b.size - count(*))
)
SELECT doc_id, count(line) AS n_lines, count(removed) AS n_removed,
       coalesce(string_agg(line_no, ',' ORDER BY line_no) FILTER (removed), '') AS removed_lines,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
"""

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DOCUMENT_NEAR_DUPLICATES = f"""
WITH RECURSIVE nodes AS (
    SELECT doc_id AS id,
           if(len(w) > 0, list_distinct([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]),
              []) AS shingles
    FROM (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS w FROM documents)
),
entries AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS MATERIALIZED (
    SELECT x.id AS a, y.id AS b FROM entries x JOIN entries y USING (shingle)
    GROUP BY x.id, y.id, x.size, y.size
    HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
),
{_COMPONENTS}
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS.format("text")} AS w FROM documents),
words AS (SELECT doc_id, generate_subscripts(w, 1) AS place, unnest(w) AS word FROM split),
windows AS (
    SELECT doc_id, generate_subscripts(texts, 1) AS start, unnest(texts) AS text
    FROM (SELECT doc_id, [array_to_string(w[i:i + 19], ' ') FOR i IN range(1, len(w) - 18)] AS texts FROM split)
),
later AS (SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY text ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place, true AS removed FROM later)
SELECT doc_id, count(word) AS n_words, count(removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""
