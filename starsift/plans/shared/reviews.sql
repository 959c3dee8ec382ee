-- The stored reviews with real nulls, one text column, and the values derived from single rows.
SELECT storage_id, app_id, review_id, score, thumbs_up_count, reviewed_at,
       nullif(user_name, 'empty') AS user_name,
       nullif(user_image, 'empty') AS user_image,
       coalesce(nullif(content_original, 'empty'), nullif(content, 'empty')) AS review_text,
       nullif(content_english, 'empty') AS content_english,
       regexp_replace(
           replace(replace(replace(replace(
               nullif(content_english, 'empty'), '[', ''), 'EN:', ''), ']', ''), '"', ''),
           '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+\z', '', 'g') AS clean_english,
       nullif(review_created_version, 'empty') AS review_created_version,
       nullif(reply_content, 'empty') AS reply_content,
       CASE WHEN strftime(try_strptime(replied_at, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                 = replied_at
            THEN try_strptime(replied_at, '%Y-%m-%d %H:%M:%S') END AS replied_at,
       nullif(topic, 'empty') AS topic,
       list_position($topics, topic) AS topic_no,
       CAST(reviewed_at AS DATE) AS review_date,
       CASE WHEN score > 3 THEN 'Positive' WHEN score = 3 THEN 'Neutral' ELSE 'Negative' END
           AS sentiment
FROM review_store
