"""Independent DuckDB SQL reference implementations of the exact corpus queries, used by tests for expected results."""

EXACT_VECTOR_SEARCH = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 20 = 0
)
QUALIFY rank <= 20
"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), urls AS (
    SELECT row_number() OVER () AS number, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule_host || rule_path) DESC) = 1
"""


def _assignment_cte(iteration: int) -> str:
    return f"""assigned_{iteration} AS (
    SELECT vec_id, vector, cluster, centroid,
        list_sum([(vector[n] - centroid[n]) * (vector[n] - centroid[n]) FOR n IN range(1, 65)])::BIGINT AS distance
    FROM vectors, centroids_{iteration}
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY distance, cluster) = 1
)"""


def _moved(iteration: int) -> str:
    return f"""centroids_{iteration + 1} AS (
    SELECT cluster, coalesce(moved, centroid) AS centroid FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY n) AS moved FROM (
            SELECT cluster, n, floor(sum(vector[n]) / count(*))::BIGINT AS mean
            FROM assigned_{iteration}, range(1, 65) dimensions(n) GROUP BY cluster, n
        ) GROUP BY cluster
    ) USING (cluster)
)"""


EMBEDDING_CLUSTERS = f"""
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS number, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id) NULLS LAST, vector) - 1)::INT AS cluster,
        vector AS centroid
    FROM vectors QUALIFY cluster < 16
), {", ".join(f"{_assignment_cte(iteration)}, {_moved(iteration)}" for iteration in range(3))}, {_assignment_cte(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned_3
"""

NEAR_DUPLICATES = r"""
WITH RECURSIVE spaced AS (
    SELECT doc_id, regexp_replace(
        lower(coalesce(text, '')),
        '[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]', ' \0 ', 'g'
    ) AS text
    FROM documents
), texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(text, '[^\x09-\x0D\x1C-\x1F\x85\p{Z}]+') AS words FROM spaced
), shingles AS MATERIALIZED (
    SELECT doc_id, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM (
        SELECT doc_id, string_agg(word, ' ') OVER (own ORDER BY n ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM texts)
        WINDOW own AS (PARTITION BY doc_id)
        QUALIFY n <= greatest(count(*) OVER own - 4, 1)
        UNION ALL
        SELECT doc_id, '' FROM texts WHERE len(words) = 0
    )
    GROUP BY doc_id, shingle
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS other_id
    FROM shingles own JOIN shingles other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 9 * sum(least(own.weight, other.weight)) >= 4 * (own.size + other.size)
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, class_id, doc_id <> class_id AS is_duplicate, n_links, count(*) OVER (PARTITION BY words) - 1 AS n_copies
FROM texts
JOIN (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id) USING (doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
