SELECT app_id, review_id, coalesce(l.raw_reply, '[Topic: Others]') AS raw_reply,
       coalesce(label, 'Others') AS topic, coalesce(l.calls, 5)::INTEGER AS calls
FROM (SELECT DISTINCT app_id, review_id FROM review_feed WHERE score <= 3)
LEFT JOIN ($labels) AS l USING (app_id, review_id)
