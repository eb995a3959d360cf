"""Brute-force DuckDB versions of the corpus queries, used as reference implementations in tests."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASED = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_REACHABLE = """
reachable(node, other) AS (
    SELECT a, b FROM links
    UNION SELECT node, b FROM reachable JOIN links ON other = a
),
roots AS (SELECT node, least(node, min(other)) AS root FROM reachable GROUP BY node)"""

VECTOR_COMPONENTS = f"""
WITH RECURSIVE
usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding)
      AND list_bool_and([isfinite(x) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT l.vec_id AS a, r.vec_id AS b
    FROM usable l JOIN usable r ON l.label = r.label AND l.vec_id <> r.vec_id
    WHERE CASE WHEN len(l.vector) = len(r.vector)
               THEN list_cosine_similarity(l.vector, r.vector) >= 0.93 END
),{_REACHABLE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(root, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN roots ON node = vec_id"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, {_WORDS.format(text=_LOWER_CASED)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 1], ' ') FOR i IN range(1, greatest(len(words), 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
common AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS shared
    FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM common JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * shared >= 80 * (l.size + r.size - shared)
),{_REACHABLE}
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       coalesce(root, doc_id) AS component_id, doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN roots ON node = doc_id"""

DEDUPLICATED_WORDS = f"""
WITH
texts AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 13 THEN string_agg(word, ' ') OVER ahead END AS run
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
judged AS (
    SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_repeat
    FROM runs
),
covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
