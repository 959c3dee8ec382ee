WITH days AS (
    SELECT app_id, task, called_at::DATE AS call_date, count(*) AS calls,
           count(*) FILTER (reply IS NULL) AS failed_calls,
           count(reply) FILTER (token_usage.prompt_tokens IS NULL
                                OR token_usage.completion_tokens IS NULL) AS unmetered_calls,
           count(DISTINCT review_id) AS reviews,
           coalesce(sum(token_usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
           coalesce(sum(token_usage.completion_tokens), 0)::BIGINT AS completion_tokens
    FROM (SELECT DISTINCT * FROM model_calls) GROUP BY ALL
)
SELECT *, (prompt_tokens + completion_tokens) * 2e-6 AS cost_usd,
       sum(prompt_tokens + completion_tokens)
           OVER (PARTITION BY app_id, task ORDER BY call_date) * 2e-6 AS cost_to_date_usd
FROM days
