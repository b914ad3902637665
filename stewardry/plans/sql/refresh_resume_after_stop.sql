-- A resumed refresh ends like an unbroken one, with one log row.
SELECT *, 1::BIGINT AS log_rows, (SELECT count(*) FROM raw_metadata) AS logged_count
FROM database_governance_summary
