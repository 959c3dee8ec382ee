WITH latest AS (
    SELECT *, coalesce(thumbs_up_count, 0) AS votes FROM ($reviews)
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY storage_id DESC) = 1
)
SELECT app_id, topic,
       row_number() OVER (
           PARTITION BY app_id, topic ORDER BY votes DESC, reviewed_at DESC NULLS LAST, review_id
       )::INTEGER AS row_no,
       review_id, votes,
       100 * votes / nullif(sum(votes) OVER (PARTITION BY app_id, topic), 0) AS vote_share_pct,
       score, reviewed_at, review_text
FROM latest WHERE topic_no IS NOT NULL QUALIFY row_no <= 10
