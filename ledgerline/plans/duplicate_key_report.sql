-- Key values held by two or more rows in each raw table, with copies and distinct whole-row versions.
SELECT 'charges_view' AS table_name, CAST(id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT t) AS BIGINT) AS versions
FROM (SELECT id, charges_view AS t FROM charges_view) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'subscriptions', CAST(id AS VARCHAR), count(*), count(DISTINCT t)
FROM (SELECT id, subscriptions AS t FROM subscriptions) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'customers_view', CAST(id AS VARCHAR), count(*), count(DISTINCT t)
FROM (SELECT id, customers_view AS t FROM customers_view) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'invoices_view', CAST(id AS VARCHAR), count(*), count(DISTINCT t)
FROM (SELECT id, invoices_view AS t FROM invoices_view) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'credit_histories', CAST(id AS VARCHAR), count(*), count(DISTINCT t)
FROM (SELECT id, credit_histories AS t FROM credit_histories) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'videos', CAST(id AS VARCHAR), count(*), count(DISTINCT t)
FROM (SELECT id, videos AS t FROM videos) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'facelesses', CAST(id AS VARCHAR), count(*), count(DISTINCT t)
FROM (SELECT id, facelesses AS t FROM facelesses) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'real_clones', CAST(id AS VARCHAR), count(*), count(DISTINCT t)
FROM (SELECT id, real_clones AS t FROM real_clones) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'captions', CAST(id AS VARCHAR), count(*), count(DISTINCT t)
FROM (SELECT id, captions AS t FROM captions) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
