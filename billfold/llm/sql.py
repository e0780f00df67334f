"""DuckDB equivalents of the queries that can be expressed in SQL."""

from billfold.llm.queries import URL_RULES

_RULES = ", ".join(map(str, URL_RULES))


def _ascii_lower(expr: str) -> str:
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate(coalesce({expr}, ''), '{uppercase}', '{uppercase.lower()}')"


URL_VERDICTS = f"""
WITH located AS (
    SELECT page_id, {_ascii_lower("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, suffix || stem AS rule, coalesce(ruling, 'allow') AS verdict
FROM located LEFT JOIN (VALUES {_RULES}) rules(suffix, stem, ruling)
    ON ends_with('.' || host, '.' || suffix) AND starts_with(path, stem)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_PLAIN_WORDS = (
    rf"regexp_extract_all({_ascii_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(len(words), 10) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, words[place:place + size - 1] AS stretch
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place FROM items WHERE size > 0)),
stretches AS (
    SELECT doc_id, place, words[place:place + size - 1] AS stretch
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS place
          FROM docs, (SELECT DISTINCT size FROM windows))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS item_ids
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS word
          FROM stretches JOIN windows USING (stretch))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
       if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL)
               AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
"""
