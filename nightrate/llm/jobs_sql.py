"""DuckDB reference queries that compute the SQL-expressible columns of the job outputs independently of Spark."""

_LOWERCASED_TEXT_SQL = """
SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
FROM documents
"""

EXACT_DUPLICATE_GROUPS_SQL = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM ({_LOWERCASED_TEXT_SQL})
WINDOW equal AS (PARTITION BY text)
"""

UNIGRAM_BASELINE_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), chr(10))) AS token
    FROM ({_LOWERCASED_TEXT_SQL})
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE doc_id NOT IN (SELECT doc_id FROM held_out) GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, (SELECT train_tokens FROM totals) AS train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1e0) / (SELECT train_tokens + 0.1e0 * (vocabulary + 1) FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""
