SELECT r.app_id, count(*) AS total_rows, count(*) - count(DISTINCT r.review_id) AS surplus_rows,
       count(*) FILTER (r.review_text IS NULL) AS no_text,
       count(*) FILTER (r.reviewed_at IS NULL) AS no_time,
       count(*) FILTER (r.score IS NULL OR r.score NOT BETWEEN 1 AND 5) AS bad_score,
       count(*) FILTER (r.score <= 3 AND (r.content_english IS NULL OR r.topic IS NULL))
           AS unenriched,
       count(*) FILTER (NOT regexp_full_match(r.content_english, $valid_translation))
           AS invalid_translations,
       count(*) FILTER (r.content_english = '[EN: Cannot be translated]') AS fallback_translations,
       count(*) FILTER (r.topic IS NOT NULL AND r.topic_no IS NULL) AS stray_topics,
       count(*) FILTER (raw.replied_at <> 'empty' AND r.replied_at IS NULL)
           AS unreadable_reply_times,
       count(*) FILTER (r.replied_at < r.reviewed_at) AS early_replies
FROM ($reviews) AS r JOIN review_store AS raw USING (storage_id)
GROUP BY ALL
