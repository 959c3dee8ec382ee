SELECT task, window_start, window_start + INTERVAL 60 MINUTE AS window_end, count(*) AS calls,
       count(*) - count(reply) AS failed_calls, 100 * failed_calls / count(*) AS failure_pct,
       avg(latency_ms) FILTER (reply IS NOT NULL) AS avg_latency_ms,
       max(latency_ms) FILTER (reply IS NOT NULL) AS max_latency_ms,
       sum(coalesce(token_usage.prompt_tokens, 0)::BIGINT
           + coalesce(token_usage.completion_tokens, 0))::BIGINT AS tokens
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, called_at) - unnest([0, 1, 2, 3]) * INTERVAL 15 MINUTE
                  AS window_start
    FROM (SELECT DISTINCT * FROM model_calls)
)
GROUP BY task, window_start
