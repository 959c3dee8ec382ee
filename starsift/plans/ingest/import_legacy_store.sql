SELECT app_id, review_id, user_name, user_image, review_text AS content_original, content_english,
       score, thumbs_up_count, review_created_version, reviewed_at, reply_content, replied_at,
       topic,
       date_trunc('month', reviewed_at)::DATE AS review_month
FROM ($reviews)
