SELECT coalesce(COLUMNS(*)::VARCHAR, 'empty')
FROM (
    SELECT app_id, review_id, user_name, user_image, content AS content_original, score,
           thumbs_up_count, review_created_version,
           strftime(reviewed_at, '%Y-%m-%d %H:%M:%S') AS reviewed_at, reply_content,
           strftime(replied_at, '%Y-%m-%d %H:%M:%S') AS replied_at
    FROM ($home_feed)
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY fetched_at DESC, record_id DESC) = 1
)
