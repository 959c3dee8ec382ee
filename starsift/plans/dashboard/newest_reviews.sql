SELECT app_id,
       row_number() OVER (
           PARTITION BY app_id ORDER BY reviewed_at DESC NULLS LAST, review_id, storage_id
       )::INTEGER AS row_no,
       storage_id, review_id, reviewed_at, score, review_text
FROM ($reviews) QUALIFY row_no <= 5000
