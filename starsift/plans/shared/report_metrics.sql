-- Every figure of the report on the reviews in `charted`, headed by the time in `marker`.
WITH charts AS MATERIALIZED ($charts),
totals AS (
    SELECT series, report_period, sum(score) AS dividend, count(score) AS divisor,
           count(*) AS total, count(topic_no) AS labelled
    FROM charted GROUP BY ALL
),
labels AS (
    SELECT t.series, t.report_period, item, total, labelled, count(c.series) AS n
    FROM (SELECT *, unnest(['Positive', 'Neutral', 'Negative'] || $topics) AS item FROM totals) AS t
    LEFT JOIN charted AS c ON c.series = t.series AND c.report_period = t.report_period
                          AND (item = sentiment OR item = topic AND topic_no IS NOT NULL)
    GROUP BY ALL
),
sections AS (
    SELECT series, report_period, 'score_cards' AS section, 'all' AS item,
           MAP {'average_rating': $rounded_quotient, 'total_reviews': total} AS metrics
    FROM totals
    UNION ALL
    SELECT series, report_period, 'rating_trend', bucket::VARCHAR,
           MAP {'avg_score': avg_score, 'review_count': review_count,
                'count_growth': count_growth, 'avg_growth': avg_growth}
    FROM charts
    UNION ALL
    SELECT series, report_period, 'sentiment_trend', bucket::VARCHAR,
           MAP {'positive_count': positive_count, 'positive_growth': positive_growth,
                'neutral_count': neutral_count, 'neutral_growth': neutral_growth,
                'negative_count': negative_count, 'negative_growth': negative_growth}
    FROM charts
    UNION ALL
    SELECT series, report_period, 'sentiment_share', item,
           MAP {'review_count': n, 'share_pct': 100 * n / total}
    FROM labels WHERE item NOT IN $topics
    UNION ALL
    SELECT series, report_period, 'topic_share', item,
           MAP {'review_count': n, 'share_pct': $rounded_quotient}
    FROM (SELECT *, 100 * n AS dividend, labelled AS divisor FROM labels) WHERE item IN $topics
)
SELECT series AS app_id, report_period, section, item,
       unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS metric_value,
       replace(installs, '.', ',') AS downloads,
       (SELECT max(last_updated) FROM marker) AS last_updated
FROM sections LEFT JOIN ($latest_listings) AS listing ON listing.app_id = series
