"""Brute-force DuckDB reference SQL for some of the text queries. Assumes unique ids."""

BENCHMARK_CONTAMINATION = r"""
WITH item_words AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM benchmark
), item_starts AS (
    SELECT *, least(len(words), 5) AS width, unnest(range(len(words) - width + 1)) AS start
    FROM item_words WHERE len(words) > 0
), item_shingles AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, words) AS size
    FROM (SELECT DISTINCT item_id, words, words[start + 1:start + width] AS shingle
          FROM item_starts)
), doc_starts AS (
    SELECT doc_id, width, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM documents, (SELECT DISTINCT width FROM item_starts)
), doc_shingles AS (
    SELECT DISTINCT doc_id, unnest([words[at_word + 1:at_word + width]
                                    FOR at_word IN range(len(words) - width + 1)]) AS shingle
    FROM doc_starts
), contained AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM doc_shingles JOIN item_shingles USING (shingle)
    GROUP BY doc_id, item_id, words, size
    HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       first(item_id ORDER BY containment DESC, item_id) AS item_id,
       max(containment) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
                               ('0b' || substr(bits, 5 * digit + 1, 5))::INT + 1, 1)
                        FOR digit IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

REPEATED_WORDS_REMOVED = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[n:n + 34], ' ')
                   FOR n IN range(1, len(words) - 33)]) AS wording
    FROM texts
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 35)) AS place
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY wording) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""
