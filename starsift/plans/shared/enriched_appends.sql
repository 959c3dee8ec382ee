-- The feed rows in `appended`, enriched and laid out as the store returns them.
SELECT record_id, fetched_at, app_id, review_id, user_name, user_image, content AS content_original,
       CASE WHEN score <= 3 THEN coalesce(translation, '[EN: Cannot be translated]') END
           AS content_english,
       score, thumbs_up_count, review_created_version, reviewed_at, reply_content, replied_at,
       CASE WHEN score <= 3 THEN coalesce(label, 'Others') END AS topic
FROM appended
LEFT JOIN ($translations) USING (app_id, review_id)
LEFT JOIN ($labels) USING (app_id, review_id)
