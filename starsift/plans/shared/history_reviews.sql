-- The good lines of the history export, as reviews.
WITH documents AS (
    SELECT line_id, app_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc
    FROM history_lines
)
SELECT line_id, app_id, doc ->> 'reviewId' AS review_id, doc ->> 'userName' AS user_name,
       doc ->> 'userImage' AS user_image, doc ->> 'content' AS content_original,
       NULL::VARCHAR AS content_english,
       TRY_CAST(doc ->> 'score' AS INTEGER) AS score,
       TRY_CAST(doc ->> 'thumbsUpCount' AS BIGINT) AS thumbs_up_count,
       doc ->> 'reviewCreatedVersion' AS review_created_version,
       try_strptime(doc ->> 'at', '%Y-%m-%d %H:%M:%S') AS reviewed_at,
       doc ->> 'replyContent' AS reply_content,
       try_strptime(doc ->> 'repliedAt', '%Y-%m-%d %H:%M:%S') AS replied_at,
       NULL::VARCHAR AS topic
FROM documents
WHERE json_type(doc) = 'OBJECT' AND json_type(doc, 'reviewId') = 'VARCHAR'
  AND list_bool_and([
      coalesce(json_type(doc, field), 'NULL') IN ('NULL', 'VARCHAR')
      FOR field IN ['userName', 'userImage', 'content', 'reviewCreatedVersion', 'replyContent']])
  AND ((doc ->> 'score') IS NULL OR json_type(doc, 'score') LIKE '%BIGINT' AND score IS NOT NULL)
  AND ((doc ->> 'thumbsUpCount') IS NULL
       OR json_type(doc, 'thumbsUpCount') LIKE '%BIGINT' AND thumbs_up_count IS NOT NULL)
  AND (doc ->> 'at') IS NOT DISTINCT FROM strftime(reviewed_at, '%Y-%m-%d %H:%M:%S')
  AND (doc ->> 'repliedAt') IS NOT DISTINCT FROM strftime(replied_at, '%Y-%m-%d %H:%M:%S')
