-- The current-state subscriptions table: each subscription id at its newest version.
SELECT * FROM ${include:_newest_subscriptions} s
