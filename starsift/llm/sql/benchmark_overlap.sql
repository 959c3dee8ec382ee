-- Each document's words that lie in a window of a benchmark item, and the items that it meets.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND size > 0),
runs AS MATERIALIZED (
    SELECT row_no, id, is_item, n_words, place,
           list(word) OVER (PARTITION BY row_no ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT row_no, id, is_item, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place
          FROM texts)
),
hits AS (
    SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.place, d.place + len(i.run))) AS place
    FROM (SELECT row_no, place, run[:size] AS run FROM runs, sizes WHERE NOT is_item) AS d
    JOIN (SELECT id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)) AS i USING (run)
),
found AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (row_no) WHERE NOT is_item
