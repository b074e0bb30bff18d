"""Reference DuckDB queries used in tests to validate the Spark results that SQL can express."""

EMBEDDING_NEIGHBOURS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
distances AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM usable q
    JOIN usable c ON c.vec_id <> q.vec_id AND len(c.vector) = len(q.vector)
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM distances
QUALIFY rank <= 10
"""

URL_RULE_MATCHES = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY p.page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

# DuckDB has no CRC-32 function, so `documents` must include a precomputed `held_out` column.
WORD_COUNT_SCORES = r"""
WITH tokens AS (
    SELECT doc_id,
           held_out,
           unnest(list_append(regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(uses), 0)::BIGINT AS uses, count(*) AS types FROM counts)
SELECT doc_id,
       held_out,
       count(*) AS n_tokens,
       count(uses) AS n_known,
       (SELECT uses FROM totals) AS train_tokens,
       sum(log10((coalesce(uses, 0) + 0.1) / (SELECT uses + 0.1 * (types + 1) FROM totals)))
           AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
