"""DuckDB SQL reference queries that reproduce selected corpus jobs over the same tables."""

# Only valid for pages that declare no redirect or canonical link.
URL_VERDICTS_WITHOUT_ALIASES_SQL = """
WITH rules (host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'), ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT row_number() OVER () AS line, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(r.host || r.path) DESC) = 1
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), records AS (
    SELECT page_id, payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS response_id,
           row_number() OVER (PARTITION BY payload ORDER BY page_id DESC NULLS LAST) > 1 AS revisits
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[substr(bits, i, 5)::BIT::INTEGER + 1]
           FOR i IN range(1, 160, 5)
       ], '') AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN response_id END AS refers_to
FROM records
"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS line, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(len(words), 10) AS n FROM benchmark
), phrases AS (
    SELECT item, n, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM items WHERE n > 0
), stretches AS (
    SELECT line, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM phrases)) AS n FROM docs)
), hit_words AS (
    SELECT line, item, unnest(range(start, start + n)) AS word
    FROM stretches JOIN phrases USING (phrase)
), hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.line IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits ON docs.line = hits.line
"""
