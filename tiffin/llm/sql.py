"""Brute-force DuckDB SQL reference implementations of the corpus queries, used for expected results in tests."""

# Connected components. Expects an edge table ``links(a, b)`` with every edge in both directions.
_COMPONENTS_CTE = """
reached(id, other) AS (SELECT a, a FROM links UNION SELECT id, b FROM reached JOIN links ON other = a),
groups AS (SELECT id, min(other) AS smallest FROM reached GROUP BY id)"""

_IS_FINITE_EMBEDDING = "embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
firsts AS (SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 100 AND first_id < page_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN first_id END AS refers_to
FROM firsts"""

DETECTED_LICENSES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
named AS (
    SELECT doc_id, len(words) AS n_words, list_filter(list_transform(words, lambda word, at_word: {
        'start': at_word - 1,
        'label': CASE WHEN word IN ('mit', 'apache') AND words[at_word + 1] = 'license' THEN word
                      WHEN word = 'general' AND words[at_word + 1:at_word + 2] = ['public', 'license'] THEN 'gpl' END
    }), lambda found: found.label IS NOT NULL) AS names
    FROM texts)
SELECT doc_id, n_words, len(names) AS n_base, names[1].start AS first_word, names[-1].start AS last_word,
       coalesce(array_to_string(list_sort(list_distinct([name.label FOR name IN names])), ','), '') AS base_labels
FROM named"""

SIMILAR_VECTORS = f"""
WITH RECURSIVE vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE {_IS_FINITE_EMBEDDING} AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y ON x.vec_id <> y.vec_id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.9),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
       coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
FROM embeddings LEFT JOIN groups ON id = vec_id"""

SIMILAR_TEXTS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, word || ' ' || coalesce(following, '') AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS following FROM texts)
    WHERE following IS NOT NULL OR n_words = 1),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
       doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN groups ON id = doc_id"""

TOP_K_INNER_PRODUCTS = f"""
WITH vectors AS (SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings WHERE {_IS_FINITE_EMBEDDING}),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 5"""
