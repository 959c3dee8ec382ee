-- Each word of five letters and three uses, with its near words' number, its form and its root.
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all(
                     translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     '[a-z\x{C0}-\x{FF}]+')) AS word
          FROM documents)
    WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
),
gaps AS MATERIALIZED (
    SELECT word, place, left(word, place) || substring(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
shortened AS (SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)),
near AS (
    SELECT a.word, b.word AS other
    FROM gaps AS a JOIN gaps AS b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened
    UNION SELECT rest, word FROM shortened
),
formed AS MATERIALIZED (
    SELECT w.word, w.n, count(o.word) AS n_near,
           if(max(o.n) >= 2 * w.n, first(o.word ORDER BY o.n DESC, o.word), NULL) AS form,
           if(max(o.n) >= 2 * w.n, max(o.n), NULL) AS form_n
    FROM words AS w LEFT JOIN near USING (word) LEFT JOIN words AS o ON o.word = other
    GROUP BY w.word, w.n
),
rooted (word, root) AS (
    SELECT word, word FROM formed WHERE form IS NULL
    UNION ALL
    SELECT formed.word, root FROM formed JOIN rooted ON form = rooted.word
)
SELECT word, form, root, n, n_near, form_n FROM formed JOIN rooted USING (word)
