-- Entries after which a user's running balance (by created_at, then id) falls below ten from ten or more.
WITH e AS (SELECT DISTINCT ON (id) id, user_id, created_at, amount FROM credit_histories),
b AS (
  SELECT *, sum(amount) OVER (PARTITION BY user_id ORDER BY created_at, id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM e
)
SELECT CAST(user_id AS VARCHAR) AS user_id, CAST(id AS VARCHAR) AS ledger_id, created_at AS alerted_at, balance
FROM b WHERE balance < 10 AND balance - amount >= 10
