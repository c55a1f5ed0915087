-- Daily paid revenue over the newest version of every charge.
SELECT * FROM ${include:daily_paid_revenue} d
