"""Simple DuckDB SQL reference implementations of selected corpus queries."""

FILTER_ORDER_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS toxic, concat(
        IF(len(words) < 50, 'A', ''),
        IF(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), kinds AS (
    SELECT *, count(*) AS n FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS it
), steps AS (
    SELECT a.it || b.it || c.it || d.it || e.it AS filter_order, step::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct([a.it, b.it, c.it, d.it, e.it])) = 5
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
        translate(failed, left(filter_order, step - 1), '') != failed AS is_gone
    FROM kinds, steps
), counts AS (
    SELECT part, filter_order, step,
        sum(IF(NOT fails AND NOT is_gone, n, 0))::BIGINT AS kept,
        sum(IF(fails AND NOT is_gone, n, 0))::BIGINT AS removed,
        sum(IF(fails AND is_gone, n, 0))::BIGINT AS redundant,
        sum(IF(fails AND length(failed) = 1, n, 0))::BIGINT AS unique_fails,
        sum(IF(fails AND NOT is_gone AND good, n, 0))::BIGINT AS good_lost,
        sum(IF(fails AND NOT is_gone AND toxic, n, 0))::BIGINT AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
"""

_LOWER_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""
_WORD_NGRAMS = "unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)])"

BENCHMARK_OVERLAPS = f"""
WITH texts AS (
    SELECT doc_id, {_LOWER_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_LOWER_WORDS} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0
), windows AS (
    SELECT item_id, {_WORD_NGRAMS} AS passage FROM items
), passages AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start, {_WORD_NGRAMS} AS passage
    FROM texts, (SELECT DISTINCT size FROM items)
), places AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM passages JOIN windows USING (passage)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM places GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
