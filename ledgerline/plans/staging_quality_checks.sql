-- Failure counts of the declared not-null and uniqueness checks on the staged billing and credit tables.
SELECT 'charges_view' AS model, 'id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS failures FROM charges_view
UNION ALL SELECT 'charges_view', 'amount', 'not_null', count(*) FILTER (WHERE amount IS NULL) FROM charges_view
UNION ALL SELECT 'charges_view', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM charges_view WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'customers_view', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM customers_view
UNION ALL SELECT 'customers_view', 'stripe_id', 'not_null', count(*) FILTER (WHERE stripe_id IS NULL) FROM customers_view
UNION ALL SELECT 'customers_view', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM customers_view WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'invoices_view', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM invoices_view
UNION ALL SELECT 'invoices_view', 'stripe_id', 'not_null', count(*) FILTER (WHERE stripe_id IS NULL) FROM invoices_view
UNION ALL SELECT 'invoices_view', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM invoices_view WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'plans', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM plans
UNION ALL SELECT 'plans', 'stripe_id', 'not_null', count(*) FILTER (WHERE stripe_id IS NULL) FROM plans
UNION ALL SELECT 'plans', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM plans WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'subscriptions', 'id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'stripe_id', 'not_null', count(*) FILTER (WHERE stripe_id IS NULL) FROM subscriptions
UNION ALL SELECT 'subscriptions', 'id', 'unique', (SELECT count(*) FROM (SELECT id FROM subscriptions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'credit_events', 'credit_event_id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM credit_events
UNION ALL SELECT 'credit_events', 'credit_event_id', 'unique', (SELECT count(*) FROM (SELECT id FROM credit_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'credit_histories', 'credit_history_id', 'not_null', count(*) FILTER (WHERE id IS NULL) FROM credit_histories
UNION ALL SELECT 'credit_histories', 'user_id', 'not_null', count(*) FILTER (WHERE user_id IS NULL) FROM credit_histories
UNION ALL SELECT 'credit_histories', 'credit_event_id', 'not_null', count(*) FILTER (WHERE credit_events_id IS NULL) FROM credit_histories
UNION ALL SELECT 'credit_histories', 'credit_history_id', 'unique', (SELECT count(*) FROM (SELECT id FROM credit_histories WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
