WITH snapshots AS (
    SELECT *, regexp_replace(installs, '[.,+]', '', 'g') AS digits
    FROM app_listings WHERE lang = 'id' AND country = 'id'
),
figures AS (
    SELECT listing_id, s.app_id, fetched_at, s.score AS listed_score,
           CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN digits::BIGINT END
               AS min_installs,
           count(storage_id) AS reviews_so_far, avg(r.score) AS review_rating
    FROM snapshots AS s
    LEFT JOIN review_store AS r ON r.app_id = s.app_id AND reviewed_at <= fetched_at
    GROUP BY ALL
)
SELECT *, 1000 * reviews_so_far / nullif(min_installs, 0) AS reviews_per_1000_installs FROM figures
