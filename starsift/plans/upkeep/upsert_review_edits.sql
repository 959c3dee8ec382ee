WITH stored AS (
    SELECT app_id, review_id, content_english, topic,
           {'user_name': user_name, 'content_original': review_text, 'score': score,
            'thumbs_up_count': thumbs_up_count, 'reviewed_at': reviewed_at,
            'reply_content': reply_content} AS held
    FROM ($reviews)
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY storage_id DESC) = 1
),
fetched AS (
    SELECT app_id, review_id,
           {'user_name': nullif(user_name, 'empty'), 'content_original': nullif(content, 'empty'),
            'score': score, 'thumbs_up_count': thumbs_up_count, 'reviewed_at': reviewed_at,
            'reply_content': nullif(reply_content, 'empty')} AS seen
    FROM ($home_feed)
    QUALIFY row_number() OVER (
        PARTITION BY app_id, review_id ORDER BY fetched_at DESC, record_id DESC) = 1
),
merged AS (
    SELECT *, result.content_original IS NOT DISTINCT FROM held.content_original
              AND result.score <= 3 AS still_applies
    FROM (
        SELECT *, coalesce(seen, held) AS result
        FROM stored FULL JOIN fetched USING (app_id, review_id)
    )
)
SELECT app_id, review_id, result.*,
       CASE WHEN still_applies THEN content_english END AS content_english,
       CASE WHEN still_applies THEN topic END AS topic,
       CASE WHEN held IS NULL THEN 'inserted'
            WHEN result IS DISTINCT FROM held THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM merged
