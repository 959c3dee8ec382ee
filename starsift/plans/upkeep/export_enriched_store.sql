SELECT coalesce(COLUMNS(*)::VARCHAR, 'empty')
FROM (
    SELECT app_id, review_id, user_name, user_image, review_text AS content_original,
           if(in_backlog, coalesce(translation, '[EN: Cannot be translated]'), content_english)
               AS content_english,
           score, thumbs_up_count, review_created_version,
           strftime(reviewed_at, '%Y-%m-%d %H:%M:%S') AS reviewed_at, reply_content,
           strftime(replied_at, '%Y-%m-%d %H:%M:%S') AS replied_at,
           if(in_backlog, coalesce(label, 'Others'), topic) AS topic
    FROM (SELECT *, score <= 3 AND content_english IS NULL AND topic IS NULL AS in_backlog
          FROM ($reviews))
    LEFT JOIN ($translations) USING (app_id, review_id)
    LEFT JOIN ($labels) USING (app_id, review_id)
)
