WITH appended AS (
    SELECT * FROM ($home_feed) ANTI JOIN review_store USING (app_id, review_id)
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY fetched_at DESC, record_id DESC) = 1
),
asked AS (
    SELECT *, $text_key AS text_key
    FROM (SELECT *, content_original AS review_text FROM ($enriched_appends) WHERE score <= 3)
),
usable AS (
    SELECT *, $text_key AS text_key, count(*) OVER (PARTITION BY text_key, topic) AS votes
    FROM ($reviews)
    WHERE topic_no IS NOT NULL AND regexp_full_match(content_english, $valid_translation)
      AND NOT contains(content_english, 'Cannot be translated')
),
known AS (
    SELECT text_key, arg_max(content_english, storage_id) AS known_english,
           first(topic ORDER BY votes DESC, topic_no) AS known_topic
    FROM usable GROUP BY text_key
)
SELECT app_id, review_id, score, content_original,
       coalesce(known_english, content_english) AS content_english,
       coalesce(known_topic, topic) AS topic, known_topic IS NOT NULL AS reused
FROM asked LEFT JOIN known USING (text_key)
