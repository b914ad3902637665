-- How many tables are Low.
SELECT count(*) AS low_tables FROM table_scores WHERE maturity_tier = 'Low'
