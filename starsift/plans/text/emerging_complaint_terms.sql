WITH complaints AS (
    SELECT app_id, review_id, review_text,
           review_date + (7 - isodow(review_date))::INTEGER AS bucket
    FROM ($reviews) WHERE score <= 3 AND reviewed_at IS NOT NULL AND review_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id, review_id ORDER BY storage_id DESC) = 1
),
-- Every complaint also has the empty word, which so counts the totals.
weekly AS MATERIALIZED (
    SELECT app_id, bucket, word, count(DISTINCT review_id) AS n
    FROM (SELECT *, lower(unnest(regexp_extract_all(review_text, '\pL+') || [''])) AS word
          FROM complaints)
    GROUP BY ALL
),
compared AS MATERIALIZED (
    SELECT this.app_id, this.bucket, this.word, this.n, count(earlier.n) = 0 AS is_new,
           coalesce(sum(earlier.n) FILTER (earlier.bucket >= this.bucket - 84), 0)::BIGINT AS base
    FROM weekly AS this LEFT JOIN weekly AS earlier
        ON earlier.app_id = this.app_id AND earlier.word = this.word
       AND earlier.bucket < this.bucket
    GROUP BY ALL
)
SELECT app_id, bucket, used.word, used.n AS week_count, total.n AS week_total,
       used.base AS base_count, total.base AS base_total,
       (used.n / total.n) / ((used.base + 1) / (total.base + 1)) AS lift, used.is_new
FROM compared AS used JOIN compared AS total USING (app_id, bucket)
WHERE total.word = '' AND used.n >= 3
  AND used.n * (total.base + 1) >= 3 * total.n * (used.base + 1)
