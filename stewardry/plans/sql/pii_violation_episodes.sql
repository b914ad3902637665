-- Each run of violating states, with the state after it.
WITH violating AS (
    SELECT *, step - row_number() OVER (PARTITION BY table_id, column_id ORDER BY step) AS run
    FROM column_states
    WHERE pii_non_compliant AND is_deleted IS NOT TRUE
), runs AS (
    SELECT table_id, column_id,
        row_number() OVER (PARTITION BY table_id, column_id ORDER BY run) AS episode_no,
        first(logical_table_key ORDER BY step) AS first_key,
        first(changed_at ORDER BY step) AS opened_at,
        max(step) + 1 AS step
    FROM violating
    GROUP BY table_id, column_id, run
)
SELECT table_id, column_id, episode_no, first_key AS logical_table_key, opened_at,
    changed_at AS closed_at,
    CASE
        WHEN update_id IS NULL THEN 'open'
        WHEN is_deleted THEN 'deleted'
        WHEN security_classification IS NOT NULL THEN 'classified'
        ELSE 'unflagged'
    END AS outcome,
    (epoch_us(changed_at) - epoch_us(opened_at)) // 1000000 AS open_seconds
FROM runs LEFT JOIN column_states USING (table_id, column_id, step)
