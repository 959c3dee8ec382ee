-- The topic that replaying the log gives each review that gets a reply within five asks.
SELECT *, coalesce([name FOR name IN $topics IF contains(raw_reply, name)][1], raw_reply) AS label
FROM (
    SELECT app_id, review_id, arg_min(reply, ask) AS raw_reply, min(ask) AS calls
    FROM ($asks) WHERE task = 'topic' AND ask <= 5 AND reply IS NOT NULL GROUP BY ALL
)
