-- Credits granted, spent and balance per user over the distinct ledger entries.
WITH e AS (SELECT DISTINCT ON (id) * FROM credit_histories)
SELECT CAST(user_id AS VARCHAR) AS user_id,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0.0) AS granted,
       coalesce(sum(-amount) FILTER (WHERE amount < 0), 0.0) AS spent,
       coalesce(sum(amount) FILTER (WHERE amount > 0), 0.0) - coalesce(sum(-amount) FILTER (WHERE amount < 0), 0.0) AS balance,
       CAST(count(*) AS BIGINT) AS entries
FROM e GROUP BY 1
