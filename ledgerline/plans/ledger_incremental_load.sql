-- The staged ledger with each ledger id once (rows sharing an id are copies).
SELECT DISTINCT ON (credit_history_id) * FROM ${include:stage_credit_histories} s
WHERE credit_history_id IS NOT NULL
