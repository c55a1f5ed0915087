-- The current-state charges table: each charge id at its newest version.
SELECT * FROM ${include:_newest_charges} c
