-- Each document's token counts and add-one score, as in `document_likelihoods`.
-- `documents_in_folds` is the documents with their `held_out` flag.
WITH tokens AS (
    SELECT row_no, doc_id, held_out,
           unnest(regexp_extract_all(folded, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM (
        SELECT row_number() OVER () AS row_no, doc_id, held_out,
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                         'abcdefghijklmnopqrstuvwxyz') AS folded
        FROM documents_in_folds
    )
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, n
