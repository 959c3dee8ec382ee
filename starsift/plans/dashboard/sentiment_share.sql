SELECT app_id, label AS sentiment, count(*) FILTER (sentiment = label) AS review_count,
       100 * review_count / count(*) AS share_pct
FROM (SELECT *, unnest(['Positive', 'Neutral', 'Negative']) AS label FROM ($reviews))
GROUP BY app_id, label
