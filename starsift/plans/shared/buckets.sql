-- From the dated reviews in `charted`: counts per `series`, `report_period` and gap-free bucket.
WITH daily AS (
    SELECT series, report_period, review_date, score, review_text, sentiment
    FROM charted
    UNION ALL BY NAME
    SELECT series, report_period,
           unnest(generate_series(min(review_date), max(review_date), INTERVAL 1 DAY))::DATE
               AS review_date
    FROM charted GROUP BY series, report_period
)
SELECT series, report_period,
       CASE report_period WHEN 'day' THEN review_date
                          WHEN 'week' THEN review_date + (7 - isodow(review_date))::INTEGER
                          ELSE last_day(review_date) END AS bucket,
       coalesce(avg(score), 0) AS avg_score,
       count(review_text) AS review_count,
       count(*) FILTER (sentiment = 'Positive') AS positive_count,
       count(*) FILTER (sentiment = 'Neutral') AS neutral_count,
       count(*) FILTER (sentiment = 'Negative') AS negative_count
FROM daily GROUP BY ALL
