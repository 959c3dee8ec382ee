-- Each document's number of distinct five-word shingles, and the smallest id that it reaches
-- through pairs with a Jaccard similarity of at least 80%.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, array_to_string(run, ' ') AS shingle
    FROM (SELECT row_no, n_words,
                 list(word) OVER (PARTITION BY row_no ORDER BY place
                                  ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
          FROM (SELECT row_no, len(words) AS n_words, unnest(words) AS word,
                       generate_subscripts(words, 1) AS place
                FROM texts))
    WHERE len(run) = least(n_words, 5)
),
sizes AS MATERIALIZED (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS overlap
          FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL)
    JOIN sizes AS a ON a.row_no = one JOIN sizes AS b ON b.row_no = other
    WHERE 100 * overlap >= 80 * (a.size + b.size - overlap)
),
reached (row_no, id) AS (
    SELECT row_no, doc_id FROM texts
    UNION
    SELECT other, id FROM reached JOIN links ON one = row_no
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(id) AS component_id
FROM texts LEFT JOIN sizes USING (row_no) JOIN reached USING (row_no)
GROUP BY row_no, doc_id, size
