SELECT storage_id, app_id,
       row_number() OVER (PARTITION BY app_id ORDER BY reviewed_at DESC, review_id, storage_id)
           AS row_no,
       review_id, user_name, user_image, review_text AS content_original,
       clean_english AS content_english, score, thumbs_up_count, review_created_version,
       reviewed_at, reply_content, replied_at, topic, sentiment
FROM ($reviews)
WHERE reviewed_at BETWEEN TIMESTAMP '2024-02-29' AND TIMESTAMP '2024-09-01 23:59:59'
