-- Each benchmark item's ten best documents by BM25 in whole numbers, with k1 = 0.8 and b = 0.75.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT DISTINCT item_id, true, text FROM benchmark)
),
uses AS MATERIALIZED (
    SELECT row_no, id, is_item, n, term, count(*) AS tf
    FROM (SELECT row_no, id, is_item, len(terms) AS n, unnest(terms) AS term FROM texts)
    GROUP BY ALL
),
corpus AS (
    SELECT count(DISTINCT row_no) AS n_documents, sum(tf) AS n_terms FROM uses WHERE NOT is_item
),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM uses, corpus WHERE NOT is_item GROUP BY term, n_documents
),
scores AS (
    SELECT i.id AS item_id, d.id AS doc_id,
           sum(i.tf * weight * ((1000000000 * d.tf)
               // (1000 * d.tf + 8 * (25 + (75 * d.n * n_documents) // n_terms))))::BIGINT AS score
    FROM uses AS i JOIN weights USING (term) JOIN uses AS d USING (term), corpus
    WHERE i.is_item AND NOT d.is_item
    GROUP BY i.id, d.row_no, d.id
)
SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id NULLS LAST)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
