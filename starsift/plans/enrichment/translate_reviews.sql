SELECT app_id, review_id, coalesce(translation, '[EN: Cannot be translated]') AS content_english,
       coalesce(t.calls, 5)::INTEGER AS calls, coalesce(t.repaired, false) AS repaired,
       regexp_full_match(content_english, $valid_translation) AS is_valid
FROM (SELECT DISTINCT app_id, review_id FROM review_feed WHERE score <= 3)
LEFT JOIN ($translations) AS t USING (app_id, review_id)
