SELECT storage_id, app_id, review_id, score,
       coalesce(translation, '[EN: Cannot be translated]') AS content_english,
       coalesce(label, 'Others') AS topic
FROM (SELECT * FROM ($reviews) WHERE score <= 3 AND content_english IS NULL AND topic IS NULL)
LEFT JOIN ($translations) USING (app_id, review_id)
LEFT JOIN ($labels) USING (app_id, review_id)
