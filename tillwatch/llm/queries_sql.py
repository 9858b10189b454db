"""Brute-force reference implementations of selected corpus jobs in DuckDB SQL."""

from tillwatch.llm.license_templates import TEMPLATES

NEAREST_NEIGHBOURS = """
WITH codes AS (
    SELECT DISTINCT vec_id, [x > 0 FOR x IN embedding] AS bits
    FROM embeddings WHERE vec_id IS NOT NULL AND len(embedding) > 0
),
distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id,
           len([i FOR i IN range(1, len(q.bits) + 1) IF q.bits[i] <> c.bits[i]])::INT AS distance
    FROM codes q JOIN codes c ON len(q.bits) = len(c.bits)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)::INT AS rank,
       neighbour_id, distance
FROM distances
QUALIFY rank <= 10
"""

_CONNECTED_COMPONENTS_CTE = """
reachable(id, reached) AS (
    SELECT id, id FROM items
    UNION
    SELECT links.id, reached FROM links JOIN reachable ON links.other = reachable.id
),
components AS (SELECT id, min(reached) AS component_id FROM reachable GROUP BY id)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS v FROM embeddings),
links AS (
    SELECT a.id, b.id AS other
    FROM items a JOIN items b ON a.label = b.label AND a.id <> b.id
    WHERE list_cosine_similarity(a.v, b.v) BETWEEN 0.93 AND 2
),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
       component_id, id = component_id AS kept
FROM components
"""

_ASCII_LOWER = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

DOCUMENT_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents
),
shingles AS (
    SELECT DISTINCT id, unnest([w[i:i + 4] FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0
),
items AS (SELECT id, count(shingle) AS size FROM words LEFT JOIN shingles USING (id) GROUP BY id),
common AS (
    SELECT a.id, b.id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT common.id, other
    FROM common JOIN items a ON a.id = common.id JOIN items b ON b.id = other
    WHERE 100 * overlap >= 75 * (a.size + b.size - overlap)
),
{_CONNECTED_COMPONENTS_CTE}
SELECT id AS doc_id, size AS n_shingles, component_id FROM items JOIN components USING (id)
"""

_WORDS = rf"regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_TEMPLATE_ROWS = ", ".join(
    f"('{template.label}', '{template.text}', {template.base})"
    for template in TEMPLATES
)

LICENSE_FINDINGS = f"""
WITH words AS (SELECT doc_id, {_WORDS} AS w FROM documents),
templates AS (SELECT *, {_WORDS} AS t FROM (VALUES {_TEMPLATE_ROWS}) AS given(label, text, base)),
places AS (
    SELECT doc_id, label, unnest([i FOR i IN range(len(w)) IF w[i + 1:i + len(t)] = t]) AS place
    FROM words JOIN templates ON base AND list_has_all(w, t)
),
named AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places GROUP BY doc_id
),
blocks AS (SELECT doc_id, unnest([w[i + 1:i + 48] FOR i IN range(0, len(w), 24)]) AS b FROM words),
contained AS (
    SELECT doc_id, string_agg(DISTINCT label, ',' ORDER BY label) AS labels,
           max(len(list_intersect(b, t)) / list_unique(t)) AS score
    FROM blocks JOIN templates ON 10 * len(list_intersect(b, t)) >= 9 * list_unique(t)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
       coalesce(base_labels, '') AS base_labels, coalesce(labels, '') AS labels,
       coalesce(score, 0) AS score
FROM words LEFT JOIN named USING (doc_id) LEFT JOIN contained USING (doc_id)
"""
